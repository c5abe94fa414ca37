SELECT delivery_id, is_delivered, is_failed, is_otif, lead_time_days FROM outcomes
