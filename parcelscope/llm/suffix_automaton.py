"""Word-level suffix automaton for a set of passages (Blumer et al., 1985).

Each state records the earliest document that contains its word sequences. This lets a passage be
matched against earlier documents only, regardless of which documents the automaton indexes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelscope.llm.batches import Words, pack_texts, split_words, unpack_texts


def build_automaton(
    passages: pa.ChunkedArray, doc_keys: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the automaton as flat arrays. `passages` must be sorted by ascending `doc_keys`."""
    words = split_words(passages)
    encoded = words.each().dictionary_encode()
    separator = len(encoded.dictionary)
    symbols = np.insert(encoded.indices.to_numpy(), words.bounds[1:], separator)
    passage_indices = np.repeat(np.arange(len(doc_keys)), np.diff(words.bounds) + 1)

    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    first_passage = [0]
    last = 0
    for symbol, passage_idx in zip(symbols.tolist(), passage_indices.tolist()):
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        first_passage.append(passage_idx)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        first_passage.append(first_passage[target])
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]

    def downcast(values) -> np.ndarray:
        values = np.asarray(values)
        return values.astype(np.min_scalar_type(values.max()))

    vocabulary, word_offsets = unpack_texts(encoded.dictionary)
    return {
        "vocabulary": vocabulary,
        "word_offsets": downcast(word_offsets),
        "degrees": downcast([len(edges) for edges in transitions]),
        "symbols": downcast([symbol for edges in transitions for symbol in edges]),
        "targets": downcast(
            [target for edges in transitions for target in edges.values()]
        ),
        "link": downcast([0, *suffix_links[1:]]),
        "longest": downcast(max_lengths),
        "origin": downcast(first_passage),
        "docs": doc_keys,
    }


def matching_statistics(
    automaton: dict[str, np.ndarray], words: Words, doc_keys: np.ndarray
) -> np.ndarray:
    """Return the length of the longest match with an earlier document that ends at each word.

    `doc_keys` holds the document key of each text in `words`.
    """
    vocabulary = pack_texts(automaton["vocabulary"], automaton["word_offsets"])
    n_states = len(automaton["link"])
    symbols = pc.index_in(words.each(), vocabulary).fill_null(-1).to_numpy()
    symbol_offsets = (symbols.astype(np.int64) * n_states).tolist()
    edge_keys = automaton["symbols"].astype(np.int64) * n_states
    edge_keys += np.repeat(np.arange(n_states), automaton["degrees"])
    get_transition = dict(zip(edge_keys.tolist(), automaton["targets"].tolist())).get
    suffix_links = automaton["link"].tolist()
    max_lengths = automaton["longest"].tolist()
    first_doc = automaton["docs"][automaton["origin"]].tolist()

    match_lengths, bounds = [], words.bounds.tolist()
    for doc_key, start, stop in zip(doc_keys.tolist(), bounds, bounds[1:]):
        state = length = 0
        for symbol_offset in symbol_offsets[start:stop]:
            while True:
                target = get_transition(symbol_offset + state)
                if target and first_doc[target] < doc_key:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                length = max_lengths[state]
            match_lengths.append(length)
    return np.array(match_lengths, np.int64)
