from __future__ import annotations

import random

from tarmac.llm.automaton import NOBODY, SuffixAutomaton


def test_window_owners_equal_a_plain_search():
    rng = random.Random(4)
    for letters in (1, 2, 3, 20):
        for _ in range(60):
            make = lambda: [rng.randrange(letters) for _ in range(rng.randrange(0, 25))]
            held = [(rng.randrange(100), make()) for _ in range(rng.randrange(0, 7))]
            automaton = SuffixAutomaton(held)
            for words in [make() for _ in range(4)] + [w for _, w in held]:
                for window in (1, 2, 5):
                    runs = [words[i : i + window] for i in range(len(words) - window + 1)]
                    expected = [
                        min((o for o, w in held for i in range(len(w) - window + 1) if w[i : i + window] == run), default=NOBODY)
                        for run in runs
                    ]
                    assert automaton.window_owners(words, window) == expected


def test_size_stays_linear():
    rng = random.Random(5)
    common = [rng.randrange(10**6) for _ in range(60)]
    held = [(i, [rng.randrange(10**6), *common, rng.randrange(10**6)]) for i in range(300)]
    assert len(SuffixAutomaton(held).link) <= 2 * sum(len(w) for _, w in held)
