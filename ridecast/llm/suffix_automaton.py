"""A word-level suffix automaton for finding repeated word sequences in a shard of passages."""

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Recognises every contiguous word sequence in ``passages``, given as (words, occurrence count) pairs."""

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], int]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._depth = [0]
        last, repeated_passage_states = 0, []
        for passage_idx, (words, occurrences) in enumerate(passages):
            # Append the passage index as a unique separator so that matches cannot cross passages.
            states = self._extend(last, [*words, passage_idx])
            last = states[-1]
            if occurrences > 1:
                repeated_passage_states += states
        # A state has multiple end positions if and only if it is the suffix link of another state.
        self._repeated = {*self._link, *repeated_passage_states, 0}

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """For each word, return the length of the longest sequence ending there that repeats in the passages."""
        transitions = self._moves
        link = self._link
        depth = self._depth
        repeated = self._repeated
        state, length, lengths = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = depth[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            lengths.append(length if state in repeated else depth[link[state]])
        return lengths

    def repeated_spans(
        self, words: Iterable[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal half-open ranges of ``words`` covered by repeats of at least ``min_words`` words."""
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(self.matching_statistics(words), start=1):
            if length >= min_words:
                should_merge = spans and end - length <= spans[-1][1]
                spans.append((spans.pop()[0] if should_merge else end - length, end))
        return spans

    def _extend(self, last: int, symbols: list[Hashable]) -> list[int]:
        """Append symbols using the online construction of Blumer et al. (1985) and return the state after each."""
        transitions = self._moves
        link = self._link
        depth = self._depth
        states = []
        for symbol in symbols:
            state, suffix = len(transitions), last
            transitions.append({})
            link.append(0)
            depth.append(depth[last] + 1)
            while suffix >= 0 and symbol not in transitions[suffix]:
                transitions[suffix][symbol] = state
                suffix = link[suffix]
            if suffix >= 0:
                target = transitions[suffix][symbol]
                link[state] = (
                    target
                    if depth[target] == depth[suffix] + 1
                    else self._split(target, suffix, symbol)
                )
            states.append(last := state)
        return states

    def _split(self, target: int, suffix: int, symbol: Hashable) -> int:
        """Clone state ``target`` for its shorter sequences, which have gained an end position, and return the clone."""
        transitions = self._moves
        link = self._link
        clone = len(self._moves)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        self._depth.append(self._depth[suffix] + 1)
        link[target] = clone
        while suffix >= 0 and transitions[suffix].get(symbol) == target:
            transitions[suffix][symbol] = clone
            suffix = link[suffix]
        return clone
