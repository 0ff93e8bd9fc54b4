"""The bounded memory of words that the encoders share."""

from __future__ import annotations

from adstash.llm.text import Remembered


def test_frequent_words_stay_and_memory_is_bounded():
    worked = []
    memory = Remembered(lambda word: worked.append(word) or word.upper(), most=10, longest=5)
    for i in range(100):
        assert memory["often"] == "OFTEN" and memory[f"w{i}"] == f"W{i}"
        assert len(memory) + len(memory.before) <= 10
    assert worked.count("often") == 1 and len(worked) == 101
    assert memory["longer"] == memory["longer"] == "LONGER"
    assert worked.count("longer") == 2
