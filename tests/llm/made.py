"""Small document tables made up for the tests, with odd rows: nulls, blanks, repeats and clashing columns."""

import random

WORDS = ["the", "river", "stone", "walks", "under", "Green", "light", "of", "seven", "hills", "and", "quiet", "birds",
         "sing", "before", "winter", "comes", "again", "to", "old", "harbour", "été", "größe", "señal"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def texts(seed=5, n=60):
    """Texts with exact copies, near copies and shared lines, then odd ones."""
    rng = random.Random(seed)
    shared = [sentence(rng, 14) for _ in range(3)]
    out = []
    for k in range(n):
        lines = [sentence(rng, rng.randrange(3, 25)) for _ in range(rng.randrange(1, 6))]
        if k % 4 == 1:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(shared))
        if k % 7 == 3:
            lines = out[rng.randrange(len(out))].split("\n")
        if k % 5 == 4:
            words = out[rng.randrange(len(out))].split(" ")
            words[rng.randrange(len(words))] = "changed"
            lines = [" ".join(words)]
        out.append("\n".join(lines))
    return out + [None, "", "", " \t\n", "\n\n", "one", "Ünï 漢字 😀 ends", "a" * 300, "12 34 -- ::"]


def documents(spark, rows=None):
    """A table with the columns of real ones, and some whose names an operator might use itself."""
    rows = [(3 * k + 1, t) for k, t in enumerate(texts())] if rows is None else rows
    full = [(d, t, None, "src", 7, "x", 1, 2.0) for d, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, id long, part string, "
                                       "shard int, value double").repartition(3)
