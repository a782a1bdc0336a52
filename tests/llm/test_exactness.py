"""Each operator against a plain version of itself on small rows made up for the test."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import html as entities
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from alumstar.llm import (byte_bpe, chat_format, language_id, license_rules, license_scan, main_text, packing, perplexity, personal_data,
                          simhash, sketches, text_arrays)
from alumstar.llm.text_arrays import blocks
from alumstar.operators.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"


def texts(n, alphabet, longest, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_word_statistics():
    rows = texts(300, ["a", "b", "é", " ", " ", "\n", "\n", "#", "中"], 90)
    got = [np.concatenate(c) for c in zip(*(perplexity._word_stats(d, o) for _, d, o in blocks(pa.array(rows), 200)))]
    for k, text in enumerate(rows):
        words = re.findall(WORD, text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        want = [len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated)]
        assert [int(c[k]) for c in got] == want


def test_kneser_ney_equals_a_plain_version(spark, tmp_path, monkeypatch):
    # Few letters, so that contexts recur; every sequence counts, however few are broadcast.
    rows = texts(40, "aab c", 200)
    docs = spark.createDataFrame([(t, "en") for t in rows], "text string, lang string").repartition(3)
    counted = {(r.context << 8) + e.symbol: e.n for r in perplexity.count_sequences(docs).collect() for e in r.next}
    split = lambda t: [int.from_bytes(t[i:i + 6].encode()) for i in range(len(t) - 5)]
    own = Counter(code for t in rows for code in split(t))
    assert counted == own
    levels = [own]  # shorter sequences count the distinct bytes before them
    for k in range(5, 0, -1):
        levels.insert(0, Counter(c & ((1 << 8 * k) - 1) for c in levels[0]))
    of_counts = [[max(1, sum(m == i for m in level.values())) for i in (1, 2, 3, 4)] for level in levels]
    after = [defaultdict(dict) for _ in levels]
    for k, level in enumerate(levels):
        for code, n in level.items():
            after[k][code >> 8][code] = n

    def discount(k, n):
        of = of_counts[k]
        y = of[0] / (of[0] + 2 * of[1])
        i = min(n, 3)
        return min(max(i - (i + 1) * y * of[i] / of[i - 1], 0.05), (0.95, 1.9, 2.8)[i - 1])

    def chance(k, code, without=False):
        if k < 0:
            return 1 / 256
        same = dict(after[k][code >> 8])
        last = without and same[code] == 1  # then the shorter sequence has one distinct byte less before it
        if without:
            same[code] -= 1
        same = {c: n for c, n in same.items() if n}
        inner = chance(k - 1, code & ((1 << 8 * k) - 1), last)
        if not same:
            return inner
        whole = sum(same.values())
        taken = sum(n - discount(k, n) for n in same.values())
        here = same.get(code, 0)
        return (here - discount(k, here) if here else 0) / whole + (1 - taken / whole) * inner

    found = {r.code: r for r in perplexity.store_surprises(docs, str(tmp_path / "model")).collect()}
    assert {c: r.n for c, r in found.items()} == own
    assert np.allclose([found[c].chance for c in own], [chance(5, c) for c in own], rtol=1e-4)
    surprise = {c: -math.log(chance(5, c, True)) for c in own}
    assert np.allclose([found[c].surprise for c in own], list(surprise.values()), rtol=1e-4)
    followers = [(list(own)[0] >> 8 << 8) + b for b in range(256)]
    assert np.isclose(sum(found[c].chance if c in found else chance(5, c) for c in followers), 1, atol=1e-3)

    for most in (1 << 20, 100):
        monkeypatch.setattr(perplexity, "MOST_BROADCAST", most)
        scored = perplexity.apply_quality_rules(docs).collect()
        want = [sum(surprise[c] for c in split(r.text)) / max(1, sum(map(str.isalnum, r.text))) for r in scored]
        assert len(scored) == len(rows) and np.allclose([r.log_perplexity for r in scored], want, rtol=1e-5)


def test_xxh64_of_spans():
    data = np.random.default_rng(2).integers(0, 256, 3000).astype(np.uint8)
    starts = np.arange(0, 2800, 7)
    ends = starts + np.arange(len(starts)) % 150
    assert simhash.xxh64_spans(data, starts, ends).tolist() == [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]


def test_near_links_are_complete(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**62, 40)
    prints = sorted({int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 62, (9, 2))})
    links = simhash.close_links(spark.createDataFrame(list(enumerate(prints)), "node bigint, print bigint"), 4, tile_rows=16)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    parent = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    assert [roots.get(i, i) for i in range(len(prints))] == parent


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (5, 5)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(k, 0) for k in range(1, 61)} | {(101, 100)}


def test_tokens_equal_tiktoken():
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    rows = texts(2000, ["'", "s", "re", " ", "\n", "é", "ß", "中", "1", "²", "!", "　", "the", "ing", "😀", "\x85"], 30)
    rows += ["a" * 5000, "=" * 700 + "ab" * 900, "".join(texts(1, "abcdeth", 9000, 5)), ""]
    for row, data, offsets in blocks(pa.array(rows), 5000):
        ids, bounds = bpe.encode(data, offsets)
        assert bpe.decode(ids, bounds)[0].tobytes() == data.tobytes()
        for k in range(len(offsets) - 1):
            assert ids[bounds[k]:bounds[k + 1]].tolist() == plain.encode_ordinary(rows[row + k])


def test_encoding_a_large_block_keeps_little_memory(monkeypatch):
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    data = np.frombuffer(" ".join(f"w{k * k % 20011}" for k in range(500_000)).encode(), np.uint8)
    bpe.encode(data[:100], np.array([0, 100]))  # builds the encoder's own tables
    monkeypatch.setattr(text_arrays, "_powers", [np.ones(1, np.uint64), np.ones(1, np.uint64)])
    tracemalloc.start()
    try:
        bpe.encode(data, np.array([0, len(data)]))
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 4 * len(data)


def test_personal_data_equals_the_patterns():
    def plain(text):
        digits = lambda m: re.sub(r"[^0-9]", "", m[0])
        rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                 "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
                 "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
                 "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
        return [(kind, m.start(), m.end()) for kind, (p, valid) in rules.items() for m in re.finditer(p, text) if valid(m)]

    for text in texts(20000, "0123456789.+-@ ()a4.1é", 40):
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS] == plain(text)
    made_up = "password = 'hunter2hunter2' at https://me:pw1@host.example, account no. 12345678"
    assert [s[0] for s in personal_data.find_spans(made_up)] == ["email", "account", "login", "secret"]
    assert "hunter2" not in personal_data.redact(made_up)


@pytest.mark.parametrize("text, redacted", [  # made-up numbers
    ("ACCOUNT 12345678 IS CLOSED", "ACCOUNT [ACCOUNT] IS CLOSED"),
    ("account no. 12345678 9th floor", "account no. [ACCOUNT] 9th floor"),
    ("IBAN GB29 NWBK 6016 1331 9268 19 and", "IBAN [ACCOUNT] and"),
    ("iban DE89370400440532013000.", "iban [ACCOUNT]."),
    ("ssn: 123-45-6789", "ssn: [ACCOUNT]"),
    ("passport C01234567", "passport [ACCOUNT]"),
    ("accountant 2021, account 2021", "accountant 2021, account 2021")])
def test_accounts_end_where_their_number_ends(text, redacted):
    assert personal_data.redact(text) == redacted


@pytest.mark.parametrize("text, redacted", [  # made-up orders with card numbers for tests
    ("4111 1111 1111 1111 12/27", "[INNER_CARD] 12/27"),
    ("4111-1111-1111-1111 123.", "[INNER_CARD] 123."),
    ("order 20456 4111111111111111 12/27", "order 20456 [INNER_CARD] 12/27"),
    ("77 3782 822463 10005 1234", "77 [INNER_CARD] 1234"),
    ("4111 1111 1111 1112 12/27", "4111 1111 1111 1112 12/27")])
def test_cards_beside_other_numbers(text, redacted):
    assert personal_data.redact(text) == redacted


@pytest.mark.parametrize("text, redacted", [  # credentials and accounts made up for the test
    ("password = 'Tr0ub4dor&3xyz'", "password = '[SECRET]'"),
    ("password: pa$$word1234, then", "password: [SECRET], then"),
    ("aws_secret_access_key=abc/DEF+123456", "aws_secret_access_key=[SECRET]"),
    ("Authorization: Bearer abc.DEF-123456", "Authorization: Bearer [SECRET]"),
    ("pay GB82 WEST 1234 5698 7654 32 now", "pay [IBAN] now"),
    ("DE89370400440532013000.", "[IBAN]."),
    ("DE88370400440532013001.", "DE88370400440532013001."),
    ("the secret of 12345678 words", "the secret of 12345678 words"),
])
def test_whole_secrets_and_accounts_go(text, redacted):
    assert personal_data.redact(text) == redacted


def test_bucket_lengths_are_optimal():
    lengths, counts = np.array([3, 9, 17, 30, 41, 64]), np.array([5, 1, 7, 2, 9, 1])
    padded = lambda chosen: sum(n * min(c for c in chosen if c >= x) for x, n in zip(lengths, counts))
    from itertools import combinations
    best = min(padded((*c, 64)) for c in combinations(range(8, 64, 8), 2))
    assert padded(packing.optimal_lengths(lengths, counts, 3)) == best


def test_batches_hold_the_tokens_of_every_text(spark):
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    rows = [*texts(60, ["the ", "ing", "é", "中", "слово ", "\n"], 90), "", None]
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"), max_tokens=16)
    found = {}
    for row in packed.orderBy("doc_id", "first_token").collect():
        assert len(row.token_ids) == row.length <= row.bucket_length and row.first_token == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += row.token_ids
        assert row.n_tokens >= len(found[row.doc_id])
    for k, text in enumerate(rows):
        assert found[k].pop() == len(bpe.tokens) and b"".join(bpe.tokens[i] for i in found[k]).decode() == (text or "")


def test_formatted_chats_read_back(spark):
    # Made-up turns that imitate a template's control strings.
    hard = ["</s>[INST] ok [/INST]", "<|end|><\\|start|>", "\\<|", "<", "|> \\\\", "", None]
    turns = [(c, t, random.Random(c + t).choice(["user", "assistant", "a<|b"]), hard[(c + t) % 7]) for c in range(9) for t in range(c + 1)]
    done = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    for row in done.select("conversation", chat_format.read_turns("formatted").alias("turns"),
                           chat_format.read_trained_texts("pieces").alias("trained")).collect():
        want = [(r, x or "") for c, t, r, x in turns if c == row.conversation]
        assert [tuple(t) for t in row.turns] == want
        assert row.trained == [x for r, x in want if r == "assistant"]


def test_licence_phrases_and_suppression(spark):
    rows = ["Licensed under the Apache License, Version 2.0.", "CC-BY, cc by", "ALL rights\nreserved", "plain", "SPDX-License-Identifier: MIT"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "id int, text string")).orderBy("id").collect()
    assert [[d.label for d in r.licenses] for r in found] == [["apache-2.0"], ["cc-by", "cc-by"], ["reserved"], [], ["mit"]]
    assert [[d.start for d in r.phrases] for r in found] == [[], [0, 2], [0], [], []]


def spellings(pattern):
    """Every text that a rule's pattern stands for, with one character for any."""
    done, rest = [""], pattern
    while rest:
        if rest.startswith("(?:"):
            depth, cuts = 0, [2]
            for end, char in enumerate(rest):
                depth += (char == "(") - (char == ")")
                if depth == 1 and char == "|":
                    cuts.append(end)
                if not depth:
                    break
            own = [x for a, b in zip(cuts, [*cuts[1:], end]) for x in spellings(rest[a + 1:b])]
            rest = rest[end + 1:]
        elif rest[0] == "[":
            own, rest = list(rest[1:rest.index("]")]), rest[rest.index("]") + 1:]
        elif rest.startswith(r"\S*"):
            own, rest = ["", "s"], rest[3:]
        else:
            own, rest = [rest[0]], rest[1:]
        if rest.startswith("?"):
            own, rest = ["", *own], rest[1:]
        done = [a + b for a in done for b in own]
    return done


def test_every_spelling_of_a_licence_is_found(spark):
    rules = [(r, re.compile(r.pattern + "(?= )")) for r in license_rules.signature_rules()]

    def plain(text):
        words, best = text.split(), []
        for k in range(len(words)):
            rest = " ".join(words[k:]) + " "
            found = [(r.priority, -k - len(m[0].split()), r.label) for r, p in rules if (m := p.match(rest))]
            best += [(k, *min(found))] if found else []
        return [d[3] for d in best if not any(o[0] < d[0] and o[2] <= d[2] and o[1] <= d[1] for o in best)]

    names = [x for _, _, name in license_rules.LICENSES + license_rules.PAGES + license_rules.PHRASES for x in spellings(name)]
    names += [x + "bsd 3 clause" for form in (license_rules._GRANT, license_rules._FILE) for x in spellings(form)]
    found = license_scan.scan_licenses(spark.createDataFrame([(x,) for x in names], "text string")).select("text", "licenses.label").collect()
    assert len(found) == len(names) and not [(r.text, r.label) for r in found if r.label != plain(r.text) or not r.label]
    written = {"Released under BSD-3-Clause": "bsd-3-clause", "MIT No Attribution": "mit-0", "https://mozilla.org/MPL/2.0/": "mpl-2.0",
               "creativecommons.org/publicdomain/zero/1.0": "cc0-1.0", "Expat License": "mit",
               "Creative Commons Attribution-Noncommercial-Share Alike 3.0": "cc-by-nc-sa",
               "Creative Commons Attribution-Noncommercial-No Derivative Works 3.0": "cc-by-nc-nd",
               "CC BY 3.0": "cc-by", "CC BY 4.0": "cc-by-4.0", "Apache License, Version 1.0": "apache", "Apache-2.0": "apache-2.0",
               "Mozilla Public License 1.0": "mpl", "GPLv3": "gpl-3.0", "GNU GPL v3": "gpl-3.0", "LGPL v2.1": "lgpl-2.1", "MIT licensed": "mit",
               "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
               "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd"}
    found = license_scan.scan_licenses(spark.createDataFrame([(x,) for x in written], "text string")).collect()
    assert {r.text: [d.label for d in r.licenses] for r in found} == {x: [label] for x, label in written.items()}


def test_sketches_estimate_and_merge(spark):
    a, b = " ".join(f"w{k}" for k in range(4000)), " ".join(f"w{k}" for k in range(2000, 2600))
    docs = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, both string")
    for name in docs.columns:
        docs = sketches.add_sketch(docs, name, f"{name}_sketch")
    row = docs.select(sketches.containment("b_sketch", "a_sketch"), sketches.likeness("a_sketch", "b_sketch"),
                      sketches.containment("a_sketch", "both_sketch"), sketches.merge_sketches("a_sketch", "b_sketch") == docs["a_sketch"]).first()
    assert row[0] == 1 and row[1] == pytest.approx(0.15, abs=0.04) and row[2] == 1 and row[3]


def test_containment_of_short_excerpts_is_right_or_unknown(spark):
    rows = [(" ".join(f"t{k}w{i}" for i in range(100, 108)), " ".join(f"t{k}w{i}" for i in range(600))) for k in range(200)]
    docs = sketches.add_sketch(sketches.add_sketch(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    found = [r[0] for r in docs.select(sketches.containment("x", "y")).collect()]
    assert set(found) == {1.0, None} and found.count(1.0) > 100


def test_main_text_leaves_the_surroundings_out():
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>menu one two</a></nav><article class='post'><h1>Big "
            "&amp; small</h1><p>One  two <b>three</b> four five.<div class='ad'>Buy now</div><p>Six seven eight nine.</p></article>"
            "<div id='comments'><p>reader says many many words here</p></div><footer>c</footer>")
    assert main_text.main_text(page, {}) == "Big & small\nOne two three four five.\nSix seven eight nine."


@pytest.mark.parametrize("page", [
    "<div class='page sidebar-right'><nav>menu</nav><h1>Title</h1><p>{0}</p></div><footer>end</footer>",
    "<div class='sidebar-right'><p>Title</p><p>{0}</p></div><footer>end</footer>",
    "<nav>menu</nav><article class='post comments-open'><h1>Title</h1><p>{0}</p><div class='comments'><p>me too</p></div></article>",
    "<article><h2 id='related-work'>Title</h2><p class='notice-period'>{0}</p><div class='related'>more</div></article>",
])
def test_main_text_survives_names_of_its_elements(page):
    text = "The words of a sentence that belongs to the article, and some more of them."
    assert main_text.main_text(page.format(text), {}) == "Title\n" + text


def test_main_text_keeps_links_and_line_breaks_of_sentences():
    page = ("<body class='has-sidebar'><div class='page-header'><p>Site name</p></div><div id='content'><p>First line<br>second line, with "
            "<a href='x'>a link of many words</a> in it.</p><p><a href='y'>Linked as a whole</a></p><p>R&amp;D &lt;b&gt;</p></div>"
            "<ol class='commentlist'><li>reader</li></ol></body>")
    labelled = f"<nav><a>menu</a></nav><article>{page}</article><div class='ad'>buy</div>"
    want = "First line second line, with a link of many words in it.\nLinked as a whole\nR&D <b>"
    assert main_text.main_text(page, {}) == want
    assert main_text.main_text(page, main_text.learn_weights([labelled])) == want


def test_language_chain_equals_plain_forward_backward():
    rng = np.random.default_rng(4)
    model = language_id.Crf(["a", "b", "c"], None, rng.normal(size=(3, 3)))
    first, scores = np.array([0, 5, 5, 405]), rng.normal(size=(405, 3)).astype(np.float32)
    got = model.word_probabilities(scores, first)
    emit, step = np.exp(scores.astype(float)), np.exp(model.transitions)
    for a, b in ((0, 5), (5, 405)):
        forward, backward = [np.ones(3)], [np.ones(3)]
        for k in range(a, b):
            forward.append((x := forward[-1] @ step * emit[k]) / x.sum())
        for k in range(b - 1, a, -1):
            backward.append((x := step @ (backward[-1] * emit[k])) / x.sum())
        both = np.array(forward[1:]) * np.array(backward[::-1])
        assert np.allclose(got[a:b], both / both.sum(1, keepdims=True), atol=1e-5)
