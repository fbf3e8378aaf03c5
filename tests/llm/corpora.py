"""Small made-up documents: copies, near copies, odd spacing, nulls, repeated rows and clashing columns."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, shard int, rank string, size double"


def documents(seed=1, n=60):
    draw = random.Random(seed)
    words = [f"{draw.choice('ABcdeéß')}{i}" for i in range(400)]
    phrase = lambda low, high: " ".join(draw.choices(words, k=draw.randint(low, high)))
    shared = [phrase(25, 60) for _ in range(4)]
    texts = [draw.choice([" ", "\n", "\t "]).join([phrase(0, 80), draw.choice(shared), phrase(0, 30)][: draw.randint(1, 3)]) for _ in range(n)]
    texts += texts[:5] + [t + " end" for t in texts[5:10]] + [None, "", " \t\n", "one", "Two words", "la " * 3000]
    rows = [(i, t, draw.choice(["a", "b", "é", None]), 7, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[7], "a", None, None, 1.0), (None, None, None, None, None, None)]


def words_of(text):
    return WORD.findall(text or "")
