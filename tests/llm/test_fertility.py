"""Quality rules: counts against plain Python, and texts that a vocabulary doesn't fit."""

import random
import re

import sentencepiece

from ledgerframe.llm.fertility import judge_texts, load_model

SCHEMA = "doc_id long, text string, lang string, kept string, entropy int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def made_rows():
    rng = random.Random(1)
    usual = "the house and garden were quiet while they read an old letter about summer rain over distant hills".split()
    text = lambda n: " ".join(rng.choice(usual) for _ in range(n))
    texts = [text(rng.randrange(60, 400)) for _ in range(200)]
    run = text(30)
    odd = [None, "", " \n\t", "one", f"{run}\n{run} x\n{run}\r\n{run}", f"{text(50)}\n\n#a b\n #a b\n#a b|<>\n" + "é\x85\xa0ü " * 9, text(200_000), "w" * 100_000]
    junk = [" ".join("".join(chr(rng.randrange(0x13A0, 0x13F0)) for _ in range(5)) for _ in range(80)), " ".join(f"{rng.random():.12f}" for _ in range(80))]
    rows = [(i, t, "en", "k", i) for i, t in enumerate([*texts, *odd, *junk])]
    return [*rows, (5, texts[5], "en", None, None), (None, texts[6], None, None, None)], len(texts), len(junk)


def test_counts_and_verdicts(spark):
    rows, n_usual, n_junk = made_rows()
    got = judge_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), load_model()).collect()
    counts = [(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got]
    assert sorted(map(repr, counts)) == sorted(repr((r[0], *plain_counts(r[1]))) for r in rows)
    assert all(r["base_failed"] == (r["n_words"] < 20 or 10 * r["n_repeat_words"] > 3 * r["n_words"]) for r in got)
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert sum(kept[i] for i in range(n_usual)) >= 0.98 * n_usual
    assert not any(kept[len(rows) - 3 - i] for i in range(n_junk))


def test_tokens_are_those_of_the_whole_text(spark):
    model = load_model()
    text = "Ein Wort, zwei Wörter; and three words with ᏣᎳᎩ among them."
    row = judge_texts(spark.createDataFrame([(1, text, None, None, None)], SCHEMA), model).first()
    ids = sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
    assert row["n_tokens"] == len(ids) and row["byte_share"] > 0 and row["chars_per_token"] == row["word_chars"] / len(ids)


def test_judging_nothing(spark):
    assert judge_texts(spark.createDataFrame([], SCHEMA), load_model()).isEmpty()
