"""Corpus operators on small made-up rows, against brute force and the sentencepiece library."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest

from ledgerframe.llm import exact, fingerprints, line_windows, mixing, near_copies, pages, passages, pieces, suffixes, toxicity

SCHEMA = "doc_id long, text string, source string, kept string, digest int, score string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, shared = prose(rng, 90), prose(rng, 60)
    texts = [base, base.replace(" ", "  "), base + " end", prose(rng, 30) + "\n" + shared + "\n" + prose(rng, 9), shared + "\n" + prose(rng, 40), prose(rng, 3000), None, "", " \n", "x", "é" * 300]
    out = [(i, t, "ab"[i % 2] if i % 5 else None, "k", i, None) for i, t in enumerate(texts)]
    return [*out, out[0], (None, prose(rng, 8), None, None, None, None), (None, None, "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing, rows):
    got = exact.exact_copies(docs).collect()
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    assert len(got) == len(rows)
    assert sum(r["kept"] for r in got) == len({bare(r[1]) for r in rows})
    keep = {r["doc_id"]: r["keep_id"] for r in got}
    assert (keep[0], keep[1], keep[6], keep[7], keep[8]) == (1, 1, 8, 8, 8)
    left = exact.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len({bare(r[1]) for r in rows})
    assert exact.exact_copies(nothing).count() == 0 and exact.drop_exact_copies(nothing).count() == 0


def test_source_mix(docs, nothing, rows):
    mix = mixing.mix_sources(docs, block_words=16)
    taken = mixing.words_taken(mix).collect()
    assert len(taken) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in taken)
    by_source = {}
    for r in taken:
        by_source.setdefault((r["source"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(v) - target) <= 1 for (_, target), v in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(sum(r["size"] for r in taken))
    assert mixing.mixed_documents(docs, mix).columns == docs.columns
    assert mixing.words_taken(mixing.mix_sources(nothing)).count() == 0


def test_mix_follows_the_schedule(spark):
    blocks = {1: 1, 2: 4000, 3: 0, 4: 37, 5: 1}
    slots = mixing._slots(spark.createDataFrame(list(blocks.items()), "source_no int, blocks long")).collect()
    assert sorted((r["source_no"], r["block"]) for r in slots) == [(s, b) for s, n in blocks.items() for b in range(n)]
    assert len({r["slot"] for r in slots}) == len(slots)
    made = spark.createDataFrame([(i, "word " * 16, "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(made, block_words=16)
    order = [r["doc_id"] for r in mix.schedule.where("first_word = 0").orderBy("slot").collect()]
    mixed = mixing.mixed_documents(made, mix).collect()
    assert [r["doc_id"] for r in mixed] == order
    for n in (50, 200, 400):  # the weights are 5, 2 and 1
        assert all(abs(sum(r["source"] == s for r in mixed[:n]) - n * w / 8) < 5 for s, w in (("a", 5), ("b", 2), ("c", 1)))


def test_repeated_strings(docs, nothing, rows):
    seen, wanted = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - suffixes.DEPTH + 1):
            first = seen.setdefault(data[i : i + suffixes.DEPTH], (doc_id, i))
            if first != (doc_id, i):
                gone.update(range(i, i + suffixes.DEPTH))
        wanted.setdefault(doc_id, []).append(bytes(b for i, b in enumerate(data) if i not in gone))
    got = {}
    for r in suffixes.drop_repeated_strings(docs).collect():
        got.setdefault(r["doc_id"], []).append(bytes(r["kept"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in wanted.items()}
    assert suffixes.drop_repeated_strings(nothing).count() == 0


def test_repeated_strings_with_more_keys_than_a_bit_set_holds(spark, docs, monkeypatch):
    def cut():
        return sorted((str(r["doc_id"]), bytes(r["kept"])) for r in suffixes.drop_repeated_strings(docs).collect())

    whole = cut()
    monkeypatch.setattr(suffixes, "MOST_BITS", 2**15)
    monkeypatch.setattr(suffixes, "LEAST_KEY_BITS", (2000, 2000, 2000))  # a few keys already fill a set
    assert cut() == whole
    monkeypatch.undo()
    monkeypatch.setattr(suffixes, "MOST_BITS", 2**17)
    sets = suffixes._bit_sets(spark.range(20_000).selectExpr("id as key", "id as part"), 16)
    keys = np.arange(200_000, dtype=np.uint64)
    found = [suffixes._has(s.value, keys[i :: len(sets)]) for i, s in enumerate(sets)]
    assert len(sets) == 3 and all(f[: 20_000 // 3].all() for f in found)
    assert sum(f.sum() for f in found) < 20_000 + 0.01 * 180_000


def test_repeated_strings_free_their_shuffles(spark, docs):
    before = spark.conf.get(suffixes.FREE_SHUFFLES)
    stored = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: sum(stored.getAllFiles().apply(i).getName().startswith("shuffle_") for i in range(stored.getAllFiles().size()))
    held = shuffles()
    suffixes._publish(docs.groupBy("text").count(), "texts")
    assert shuffles() <= held and spark.conf.get(suffixes.FREE_SHUFFLES) == before


def test_lines_and_windows(spark, docs, nothing, rows):
    cut = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    assert cut[3]["n_removed"] == 0 and cut[4]["n_removed"] == len(rows[4][1].split("\n")[0]) + 1 and cut[4]["n_spans"] == 1
    span = cut[4]["removed"][0]
    assert rows[4][1][: span["start"]] + rows[4][1][span["end"] :] == cut[4]["text"]
    made = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\nB\n\nc \nd\ny"), (3, "b\nc\nq"), (4, "q"), (5, "q")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_windows.drop_repeated_windows(made).collect()}
    assert left == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc\nq", 4: "q", 5: ""}
    assert line_windows.drop_repeated_windows(docs).count() == len(rows)
    assert line_windows.drop_repeated_windows(nothing).count() == passages.drop_repeated_passages(nothing).count() == 0


def test_short_repeated_lines(spark):
    made = spark.createDataFrame([(1, "All rights reserved.\n\n長い段落には空白がない\nend"), (2, "new\n\nall  rights reserved.\n \n長い段落には空白がない\nEnd")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(made).collect()} == {1: made.first()["text"], 2: "new\n\n \n"}


def test_repeated_passages_equal_a_plain_loop(spark):
    rng = random.Random(8)
    sentences = [f"{prose(rng, rng.choice([1, 3, 8, 12]))}{rng.choice('.!?')}" for _ in range(40)]
    texts = ["".join(rng.choice(sentences).upper() + rng.choice([" ", "  ", "\n", "\n\n", "\u2028 "]) for _ in range(rng.randrange(12))) for _ in range(80)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone, at = set(), 0
        for line in text.split("\n"):
            pieces = [m.span() for m in re.finditer(r"(?:[^.!?]|[.!?](?!\s))*(?:[.!?]\s+|[.!?]?$)", line) if m.group()]
            units = [(0, len(line) + 1)] + [p for p in pieces if len(pieces) > 1 and len(line[slice(*p)].split()) >= 8]
            for start, end in sorted(units, key=lambda u: u[0]):
                name = " ".join(line[start:end].lower().split())
                if name in seen:
                    gone |= set(range(at + start, at + end))
                elif name:
                    seen.add(name)
            at += len(line) + 1
        want[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    made = spark.createDataFrame([(2**60 + i, t) for i, t in enumerate(texts)] + [(None, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in passages.drop_repeated_passages(made).collect()}
    assert {i: got[2**60 + i]["text"] for i in want} == want and got[None]["text"] == ""
    assert all(r["n_chars"] - r["n_removed"] == len(r["text"]) for r in got.values())


def test_near_copies(spark, docs, nothing, rows):
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_classes(docs).collect()}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[6] == classes[7] and classes[5] == 5
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.near_classes(nothing).count() == 0
    rng = random.Random(2)  # a chain of edits: its ends are unlike, but linked through the middle
    words, made = prose(rng, 200).split(), []
    for i in range(40):
        made.append((i, " ".join(words)))
        words[rng.randrange(200)] = f"new{i}"
    chain = near_copies.near_classes(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r["class_id"] for r in chain.collect()} == {0}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(12), []
    for _ in range(25):
        words = prose(rng, rng.choice([3, 60, 120, 200, 300])).split()
        for edits in (0, 1, 2, 3, 5):  # from equal to clearly below the threshold
            text = words[:]
            for _ in range(edits):
                text[rng.randrange(len(text))] = prose(rng, 1)
            texts.append(" ".join(text + text[:20] * rng.choice([0, 0, 9])))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    want = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                want = [min(want[i], want[j]) if x in (want[i], want[j]) else x for x in want]
    got = near_copies.near_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == dict(enumerate(want))
    assert 35 < len(set(want)) < 90


def test_near_copies_with_repeated_passages(spark):
    rng, made = random.Random(6), []
    for i in range(0, 200, 2):  # pairs that share 86% of their shingles; one text repeats half of them
        half, rest = prose(rng, 100), prose(rng, 100)
        made += [(i, f"{half} {rest} {prose(rng, 14)}"), (i + 1, f"{half} " * 40 + f"{rest} {prose(rng, 14)}")]
    classes = near_copies.near_classes(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in classes)


def test_token_ids(docs, nothing, rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = pieces.load_pieces()
    got = pieces.encode_texts(docs, known).collect()
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    assert all(r["exact"] and r["ids"] == model.encode(texts[r["doc_id"]]) for r in got if r["doc_id"] is not None)
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("aaabbethhe inr  \n\tZéß€𐍈%01<>x") for _ in range(rng.randrange(900)))
        assert known.encode(text) == model.encode(text) and known.decode(known.encode(text)) == text
    assert pieces.encode_texts(nothing, known).count() == 0


def test_fingerprints():
    rng = random.Random(3)
    text, other = prose(rng, 800), prose(rng, 800)
    same, again, moved, unlike, empty = fingerprints.fingerprints([text, text, "zz " + text, other, ""])
    alike = lambda a, b: sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) / fingerprints.BINS
    assert same == again and alike(same, moved) > 0.9 and alike(same, unlike) < 0.1 and set(empty) == {"0"}


def test_short_texts_keep_their_likeness():
    rng = random.Random(4)
    texts = [prose(rng, 12)[: rng.randint(24, 40)] for _ in range(60)]
    edited = [t[: len(t) - len(t) // 4] + u[: len(t) // 4] for t, u in zip(texts, texts[1:] + texts[:1], strict=True)]
    one, other = (pd.Series(fingerprints.fingerprints(x)) for x in (texts, edited))
    near, unlike = fingerprints.likeness.func(one, other), fingerprints.likeness.func(one, one.shift(-1, fill_value=one[0]))
    assert near.min() > 0.1 and near.mean() > 0.4 and unlike.mean() < 0.05


def test_fingerprints_of_a_table(docs, nothing, rows):
    table = docs.unionByName(docs)  # repeated rows
    got = fingerprints.fingerprint_texts(table.select("doc_id", "text", "kept"), {"text": "fingerprint"}).collect()
    plain = sorted(2 * fingerprints.fingerprints([r[1] or "" for r in rows]))
    assert sorted(r.fingerprint for r in got) == plain
    assert fingerprints.fingerprint_texts(nothing, {"text": "fingerprint"}).count() == 0


def test_page_text(spark):
    page = "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav><article><h1>Head &amp; more</h1><p>Some  text {} here<p>and more of it</article><footer>Foot</footer></body></html>"
    made = [(i, page.format(i), "x") for i in range(30)] + [(30, None, "x"), (31, "", "x"), (32, "<p", None)]
    got = {r["page_id"]: r for r in pages.extract_text(spark.createDataFrame(made, "page_id long, html string, text string")).collect()}
    assert got[7]["text"] == "Head & more Some text 7 here and more of it" and got[7]["n_chars"] == len(got[7]["text"])
    assert got[30]["text"] == got[31]["text"] == ""


def test_page_text_within_classes_named_like_hidden_tags(spark):
    page = '<html><head><title>T</title></head><body class="page-template"><nav><a href=/>Home</a></nav><article><h1 class="entry-title">Headline</h1><div class="article-head" id="a">Text {} here<button>Go</button></div></article></body></html>'
    blocks = pages.read_blocks(page.format(1))
    assert [(b.text, b.linked) for b in blocks] == [("Home", 4), ("Headline", 0), ("Text 1 here", 0)]
    made = spark.createDataFrame([(i, page.format(i)) for i in range(30)], "page_id long, html string")
    assert {r["page_id"]: r["text"] for r in pages.extract_text(made).collect()} == {i: f"Headline Text {i} here" for i in range(30)}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    made = []  # invented texts; the word "grumblefex" is the made-up insult
    for i in range(500):
        words = prose(rng, rng.randint(5, 150)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "grumblefex"
        made.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = toxicity.score_texts(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic")).where("doc_id >= 400").collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored)
    assert right >= 90
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!?")], "doc_id long, text string")
    assert [r["score"] for r in toxicity.score_texts(odd, table.where("false").select("doc_id", "toxic")).collect()] == [0, 0, 0]


@pytest.mark.parametrize("body, article", [("has-sidebar no-comments", ""), ("", "post comment-open"), ("sidebar", "post has-related")])
def test_page_text_within_classes_that_name_a_state(spark, body, article):
    page = f'<html><body class="{body}"><nav><a href=/>Home</a></nav><article class="{article}"><h1>Headline</h1><p>Text {{}} here</article><div class="site-footer">Foot</div></body></html>'
    made = spark.createDataFrame([(i, page.format(i), "x", "y") for i in range(30)], "page_id long, html string, page_html string, n_chars string")
    got = pages.extract_text(made).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Headline Text {i} here" for i in range(30)} and {r["page_html"] for r in got} == {"x"}
    assert pages.extract_text(made.where("page_id < 0")).isEmpty()
