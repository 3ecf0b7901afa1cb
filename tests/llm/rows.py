"""Small documents made up for the tests, odd ones included."""

import random

WORDS = "the of harvest ring thread amber loom weaver copper glass river stone market basket clay silk lamp forge".split()


def prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n_words))


#: Null, empty, blank, control characters, white space in a row, no spaces, one word, very long.
ODD_TEXTS = [None, "", " ", "\n\n", "\t a\x0b b \r\n", "a  b", "\x1c x\x1c y", "é ü ß 漢字 🙂", "x" * 3000, "word", prose(30_000, 1)]


def documents(spark, texts, **more):
    rows = [(i, text, "en", "web", *(v[i] for v in more.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, source string", *(f"`{k}` string" for k in more)]))
