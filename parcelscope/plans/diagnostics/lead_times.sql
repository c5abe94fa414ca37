SELECT delivery_id, carrier, lead_time_days FROM outcomes WHERE is_delivered
