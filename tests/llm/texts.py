"""Small made-up documents with odd rows, and plain models of what is computed on them."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(count=60, seed=3):
    chance = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma.", "delta", "über", "niño", "x1", "the", "of", "and", "it's", "☃"]
    words = lambda n: [chance.choice(vocabulary) + str(chance.randrange(40)) for _ in range(n)]
    passage = words(70)
    texts = [None, "", " \n\t ", "one", "one two three", "same " * 90, "a\n" * 40]
    while len(texts) < count:
        kind = chance.randrange(5)
        if kind == 0 and texts[-1]:
            near = texts[-1].split(" ")
            near[chance.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        elif kind == 1:
            texts.append(" ".join(words(30) + passage + words(30)))
        elif kind == 2:
            texts.append(chance.choice(texts))
        else:
            texts.append("  ".join(words(chance.randrange(5, 200))))
    texts.append(" ".join(words(30_000)))
    return [(3 * i, t, "en", f"host{i % 3}" if i % 7 else None, len(t or ""), 1, 2) for i, t in enumerate(texts)]


def table(spark, data):
    return spark.createDataFrame(data, SCHEMA).repartition(5)


def found(text):
    return WORD.findall(text or "")
