"""Collocations against a plain version on small rows made up for the test."""

import random
import re
from collections import Counter

from alumstar.llm import collocations as C


def plainly(rows, longest, least, inside, top):
    words, phrases = Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, longest + 1):
                phrases.setdefault(lang, Counter()).update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, f in phrases.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i:i + size]] = max(inner[p[i:i + size]], a)
        best = []
        for p, a in found.items():
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not inner[p] or 100 * inner[p] < inside * a:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_version(spark):
    rng = random.Random(5)
    common = ["new york", "New York City", "à la carte", "of the", "of", "the", "the", "é", "中 文", "x"]
    rows = [("en", None), (None, ""), ("fr", "one"), (None, "a b\x0ba b. a b,a b")]
    for _ in range(300):
        text = "".join(rng.choice(common) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ", "]) for _ in range(rng.randint(0, 25)))
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for longest, least, inside, top in ((3, 10, 50, 2000), (4, 2, 80, 7)):
        found = C.collocations(docs, longest=longest, least=least, inside_percent=inside, top=top).collect()
        assert sorted(map(tuple, found)) == plainly(rows, longest, least, inside, top) != []
    assert C.collocations(docs.limit(0)).isEmpty()
