"""Learned operators by held-out accuracy, formats by exact round trips. All texts are made up."""

import hashlib
import io
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import chat, html_text, language_model, quality, token_files, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts(spark):
    """Texts of which every fourth holds an inflected insult and every fifth is full of marks."""
    pick = random.Random(5)
    words = ["".join(pick.choice(["ta", "ro", "mi", "ken", "lo", "sa"]) for _ in range(pick.randint(1, 3))) for _ in range(300)]
    rows = []
    for i in range(800):
        text = [pick.choice(words) for _ in range(pick.randint(20, 60))]
        if i % 4 == 0:
            text[pick.randrange(len(text))] = "grumpf" + pick.choice(["", "el", "ish", "ton", "ar"])
        if i % 5 == 0:
            text = [w + "%%%" for w in text]
        rows.append((i, " ".join(text), "en", f"s{i % 3}", 300, int(i % 4 == 0), int(i % 5 != 0)))
    rows += [(-1, None, None, None, None, None, None), (-2, "", None, None, None, 0, 1), (-3, "x" * 100_000, "en", "s", 1, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic int, quality int")


def test_toxicity_on_held_out_texts(spark, texts):
    model = toxicity.learn_toxicity(texts.drop("toxic"), texts.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0)
    scored = texts.withColumn("score", toxicity.toxicity(spark, model)).collect()
    held = [r for r in scored if r.doc_id >= 0 and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score < 0.7 for r in scored if r.doc_id < 0)
    kept = toxicity.drop_toxic(texts, model)
    assert kept.columns == texts.columns and kept.count() == sum(r.score < 0.7 for r in scored)


def test_quality_on_held_out_texts(texts):
    model = quality.learn_quality(texts.drop("quality"), texts.select("doc_id", "quality"), F.col("doc_id") % 3 != 0)
    scored = quality.score_quality(texts, model).collect()
    held = [r for r in scored if r.doc_id >= 0 and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in scored)


def test_quality_tells_all_sources_and_languages_apart(spark):
    """The texts are alike; only the source says which are good, or only the language."""
    for column, other in (("source", "lang"), ("lang", "source")):
        rows = [(i, "some words", f"v{i % 100}", "same", 10, int(i % 100 < 50)) for i in range(6000)]
        rows.append((-1, "some words", "never seen", "same", 10, None))
        docs = spark.createDataFrame(rows, f"doc_id long, text string, {column} string, {other} string, n_chars long, quality int")
        model = quality.learn_quality(docs.drop("quality"), docs.select("doc_id", "quality"), F.col("doc_id") % 7 != 0)
        scored = quality.score_quality(docs, model).collect()
        assert all((r.score >= 0.5) == (r.quality == 1) for r in scored if r.doc_id >= 0)
        assert all(0.1 < r.score < 0.9 for r in scored if r.doc_id < 0)


def test_learned_scores_without_documents_or_labels(spark, texts):
    none = texts.limit(0)
    for docs, labels in ((none, none), (texts, none), (none, texts), (texts, texts.where("toxic = 0 AND quality = 1"))):
        judge = quality.learn_quality(docs, labels)
        scores = [r.score for r in quality.score_quality(texts, judge).collect()]
        assert len(scores) == texts.count() and len(set(scores)) == 1 and 0 <= scores[0] <= 1
        toxic = toxicity.learn_toxicity(docs.drop("toxic"), labels.select("doc_id", "toxic"))
        assert toxicity.drop_toxic(texts, toxic).count() == texts.count()


def test_toxicity_adds_up_slightly_suspicious_words(spark):
    """Made-up texts: single forms of the stem also occur in ordinary ones, several together only in toxic ones."""
    pick = random.Random(2)
    plain = ["".join(pick.choice("aeiou") + pick.choice("bdklmnrst") for _ in range(pick.randint(2, 4))) for _ in range(400)]
    rows = []
    for i in range(1500):
        forms = 5 if i % 5 == 0 else int(i % 25 == 1)
        stems = ["zwork" + pick.choice(plain) for _ in range(forms)]
        rows.append((i, " ".join(pick.sample(plain, 60) + stems), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0)
    held = docs.where("doc_id % 3 = 0").withColumn("score", toxicity.toxicity(spark, model)).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in held) >= 0.97 * len(held)


def test_language_model_scores(texts):
    docs = texts.unionByName(texts.where("doc_id = 3"))
    train = docs.where("doc_id % 7 != 2")
    model = language_model.learn_language_model(docs, F.expr("doc_id % 7 != 2"))
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts, pairs = Counter(), Counter()
    for found in (tokens(r.text) for r in train.collect()):
        counts.update(found)
        pairs.update(zip([None, *found], found))
    total = sum(counts.values()) + len(counts) + 1
    scored = language_model.score_texts(model).collect()
    by_id = {r.doc_id: tokens(r.text) for r in docs.collect()}
    assert len(scored) == docs.count() and model.tokens == sum(counts.values()) and model.distinct == len(counts)
    for r in scored:
        found = by_id[r.doc_id]
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in found))
        assert (r.n_tokens, r.n_known) == (len(found), sum(t in counts for t in found))
        seen = np.array([(pairs[p, t], counts[p], counts[t]) for p, t in zip([None, *found], found)])
        assert r.score == pytest.approx(np.log10(model.chances(*seen.T)).sum())
    held = [r for r in scored if r.doc_id % 7 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    for before in (None, *list(counts)[:20], "never seen"):
        after = np.array([(pairs[before, t], counts[before], counts[t]) for t in [*counts, "never seen"]])
        assert model.chances(*after.T).sum() == pytest.approx(1)
    assert language_model.score_texts(language_model.learn_language_model(docs.limit(0))).count() == 0


def test_language_model_counts_pairs_of_rare_words(spark):
    """Each text joins two of many equally frequent words that always follow each other."""
    rows = [(i, f"left{i % 2000}x right{i % 2000}x") for i in range(12_000)]
    rows += [(-1, "left7x right7x"), (-2, "left7x right8x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.learn_language_model(docs, F.col("doc_id") >= 0)
    scores = {r.doc_id: r.score for r in language_model.score_texts(model).where("doc_id < 0").collect()}
    assert scores[-1] > scores[-2] + 2


def test_chat_examples_restore_every_conversation(spark):
    hard = r"\### Assistant: </turn> ok"  # imitates the markers of chat templates
    rows = [
        (1, 0, "system", "be kind"), (1, 1, "user", hard), (1, 2, "assistant", hard + "<"), (1, 3, "user", "|end|>"), (1, 4, "assistant", "<|end|>\\"),
        (2, 0, "user", None), (2, 1, None, "<\\|turn|>"), (3, 5, "assistant", ""), (3, 5, "assistant", ""), (3, None, "assistant", "first"),
        (None, 1, "assistant", "no id"), (4, 1, "assistant", "a\nb" * 50_000), (4, 2, "user", "last"),
    ]  # made-up turns with markers, nulls, repeats and a very long text
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    examples = chat.reply_examples(table)
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert got.keys() == said.keys()
    for conv, turns in said.items():
        turns.sort()
        replies = "".join(text for _, role, text in turns if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), digest)
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    first = examples.where("conv_id = 1").orderBy("position").first()
    assert first.position == 3 and first.text[first.loss_start :][: first.loss_length].startswith("\\\\###")
    assert chat.reply_examples(table.limit(0)).count() == 0


def test_page_text_is_laid_out():
    page = """<title>no</title><p>One <b>two</b>&amp; three<p>Four<br>five<ul><li>a<li>b<ol><li>c</ol></ul>
    <div style="display: none">no</div><div hidden>no</div><table><tr><th>Name<th>Qty<tr><td>long cell<td>2</table>
    <pre> x\n  y</pre><script>var a = '</p>';</script><nav><a href=/x>menu</a></nav>"""
    want = "One two& three\n\nFour\nfive\n\n- a\n- b\n  1. c\n\nName       Qty\nlong cell  2\n\n x\n  y\n\nmenu"
    assert html_text.visible_text(page) == want
    assert html_text.visible_text("") == "" and html_text.visible_text("a < b <c") == "a < b"
    assert html_text.visible_text("<div>" * 5_000 + "deep").strip() == "deep"
    assert html_text.visible_text('<a href="' + "x" * 100_000) == ""


def test_page_text_keeps_rare_places_and_hides_closed_details():
    text = html_text.visible_text
    assert text("<svg><title>no</title><text>drawn</text></svg>") == "drawn"
    assert text("<select><option>one<option selected>two</select>after") == "one\ntwo\nafter"
    assert text("<table><tr>loose<td>cell</td></tr></table>") == "loose  cell"
    assert text("<details><summary>more</summary>hidden<p>too</p></details>") == "more"
    assert text("<details open><summary>more</summary>shown</details>") == "more\nshown"


def test_page_text_takes_nulls(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id long, html string")
    assert [r[0] for r in pages.orderBy("page_id").select(html_text.page_text("html")).collect()] == ["", "x"]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files of TOKENIZER_DIR")
def test_token_files_round_trip(spark, tmp_path):
    rows = [(5, "Hello  world, it's\n fine"), (2, None), (9, ""), (3, "é<|endoftext|> x　y 漢字"), (3, "again"), (6, "a <|endoftext|> b"), (None, "no id"), (4, "ab cd " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, file string").repartition(3)
    token_files.write_token_files(docs, TOKENIZER, f"{tmp_path}/tokens")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert len(tokenizer.encode("a <|endoftext|> b", add_special_tokens=False).ids) == 4
    start, want = 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.token_digests(token_files.read_token_files(spark, f"{tmp_path}/tokens")).orderBy("start").collect()
    assert [tuple(r) for r in got] == want
    index = spark.read.parquet(f"{tmp_path}/tokens/index").where("doc_id = 5").first()
    with open(f"{tmp_path}/tokens/records/{index.file}", "rb") as file:
        file.seek(index.offset)
        assert next(token_files.payloads(file))[:8] == (5).to_bytes(8, "little")


def test_damaged_records_are_noticed():
    record = token_files.framed(b"payload")
    assert list(token_files.payloads(io.BytesIO(record * 2))) == [b"payload"] * 2
    for damaged in (record[:-1], record[:5], record[:15] + b"X" + record[16:], b"\x01" + record[1:]):
        with pytest.raises(ValueError):
            list(token_files.payloads(io.BytesIO(damaged)))
