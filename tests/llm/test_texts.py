"""Text operators against plain Python over small tables that the tests build.

All names, numbers and addresses in them are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rillet.llm import byte_bpe, jobs, wordcodes
from rillet.llm.decontaminate import find_leaks
from rillet.llm.jaccard_join import jaccard_components
from rillet.llm.language_id import predict_language, train_language_model
from rillet.llm.personal_data import _values, find_personal_data, fit_trees, redact, train_number_judge
from rillet.llm.quality import keep_good, score_quality, train_quality_model
from rillet.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, lang string, minimiser string, digest string, span string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["the", "of", "é", "漢字"]
    base = [[draw.choice(words) for _ in range(draw.randint(1, 90))] for _ in range(60)]
    rows = [" ".join(b) for b in base]
    for b in base[:30]:  # near copies, and passages inside other texts
        near = list(b)
        near[draw.randrange(len(near))] = "changed"
        rows += [" ".join(near), " ".join(base[draw.randrange(60)] + b[:40])]
    rows += [rows[0], rows[0], "", None, " \t\n", "one", "one", "a b c d", "THE w1\tw2  w3 w4", "x" * 30_000,
             " ".join(["again"] * 50)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns have names that the operators use themselves.
    rows = [(k, t, "s", "en", "m", "d", "x") for k, t in texts.items()] + [(None, texts[0], None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages(documents, texts):
    first, want = {}, {}
    for k, text in texts.items():
        words = (text or "").encode().split()
        cut = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), k) < k:
                cut[i:i + 13] = [True] * 13
        want[k] = (len(words), sum(cut), b" ".join(w for w, c in zip(words, cut) if not c).decode())
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_passages(documents).collect()}
    assert got.pop(None)[1] == 0
    assert got == want


def test_jaccard_components(documents, texts):
    sets = {}
    for k, text in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(documents).collect()}
    assert got.pop(None)[1] is None
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_tokens_are_those_of_tiktoken_and_decode_to_the_text(documents, texts):
    path = byte_bpe.default_vocabulary(jobs.VOCABULARY)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.decode_tokens(byte_bpe.encode_texts(documents, path), path).where("doc_id is not null").collect():
        text = texts[row["doc_id"]] or ""
        assert row["tokens"] == plain.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_languages(spark):
    draw = random.Random(2)
    kinds = {"aa": "abcde", "bb": "fghij"}
    rows = [(k, "".join(draw.choice(kinds[lang] + " ") for _ in range(80)), lang)
            for k in range(80) for lang in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 .", "bb"), (92, "", None)], "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 60 or doc_id >= 90"))
    got = {r["doc_id"]: r["lang_pred"] for r in predict_language(table, model, F.col("doc_id")).collect()}
    assert all(got[k] == lang for k, _, lang in rows)
    assert [got[k] for k in (90, 91, 92)] == ["und"] * 3
    assert train_language_model(table.limit(0)).languages == []


def test_personal_data(spark):
    text = "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 +1 (652) 555-4544, 4111 1111 1111 1111, 4111 1111 1111 1112 +12"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["base"]]
             for r in find_personal_data(table).collect()}
    assert found == {1: [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                         ("phone", "+1 (652) 555-4544"), ("card", "4111 1111 1111 1111")], 2: [], 3: []}
    hidden = redact(table).first()["text"]
    assert hidden.startswith("é [email][email] [ip].[ip] 999.1.1.1 [phone], ")


def test_neighbouring_numbers_are_all_found(spark):
    # Made-up addresses and numbers.
    card, phone = "4111111111111111", "+1 (826) 555-4081"
    texts = {1: f"é {card} {card} x", 2: f"{phone} 190.137.223.204", 3: f"1234567812345678 {card}, {card}",
             4: f"{phone} 4111 1111 1111 1111", 5: "1234567812345678 1234567812345678"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]]
             for r in find_personal_data(table).collect()}
    assert found == {1: [("card", card)] * 2, 2: [("phone", phone), ("ip", "190.137.223.204")], 3: [("card", card)] * 2,
                     4: [("phone", phone), ("card", "4111 1111 1111 1111")], 5: []}
    hidden = {r["doc_id"]: r["text"] for r in redact(table).collect()}
    assert hidden == {1: "é [card] [card] x", 2: "[phone] [ip]", 3: "1234567812345678 [card], [card]",
                      4: "[phone] [card]", 5: texts[5]}


def _plain_spans(text):
    """The strict rules as plain patterns."""
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: _card(re.sub("[^0-9]", "", m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, good)) in enumerate(rules.items())
             for m in re.finditer(pattern, text) if good(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _card(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_strict_rules_against_plain_patterns(spark):
    draw = random.Random(9)
    parts = ["4111111111111111", "4111 1111 1111 1111", "+1 (826) 555-4081", "1.2.3.4", "999.1.2.3.4", "a@b.c", "x.y@z", "@", ".", "-",
             " ", "  ", "12", "007", "+", "(", ")", "é", "漢", "\n", "word", "_%", "4222222222222"]
    texts = {k: "".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for k in range(400)}
    # Extra columns have names that the operator uses itself.
    table = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], "doc_id long, text string, span string, base string")
    for row in find_personal_data(table).collect():
        assert [(s["start"], s["end"], s["kind"]) for s in row["base"]] == _plain_spans(texts[row["doc_id"]])
        assert set(row["base"]) <= set(row["spans"])


def test_personal_data_in_very_long_texts(spark):
    # Made-up numbers, thousands in a row.
    texts = {1: "4111111111111111 " * 6_000, 2: "+1 (826) 555-4081 " * 5_000, 3: "10.20.30.40 " * 4_000}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(table).collect()}
    assert {k: len(spans) for k, spans in found.items()} == {1: 6_000, 2: 5_000, 3: 4_000}
    assert redact(table.where("doc_id = 1")).first()["text"] == "[card] " * 6_000


def test_numbers_beyond_the_strict_rules_must_pass_the_judge(spark):
    draw = random.Random(2)
    digits = lambda n: "".join(str(draw.randrange(10)) for _ in range(n))  # noise and made-up phone numbers
    rows = [(k, f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} or order {digits(4)}.{digits(6)}") for k in range(400)]
    rows.append((400, f"call +1 (826) 555-4081 10.20.30.40, order {digits(4)}.{digits(6)} 12"))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    spark.sparkContext.setJobGroup("judge", "training")
    judge = train_number_judge(table)
    spark.sparkContext.setJobGroup("after", "")
    # Each job leaves buffers on the driver, so training must not take one for each level of each tree.
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("judge")) <= 8
    text = rows[-1][1]
    spans = lambda judge: {text[s["start"]:s["end"]] for s in find_personal_data(table.where("doc_id = 400"), judge).first()["spans"]}
    assert "+1 (826) 555-4081" in spans(judge)
    assert not any(s in spans(judge) for s in text.split(" order ")[1].split())
    assert "+1 (826) 555-4081" not in spans(judge._replace(least=float("inf")))


def test_trees_from_counts_are_those_that_spark_fits_to_all_rows(spark):
    draw = np.random.default_rng(3)
    rows = np.column_stack([draw.integers(0, n, 500) for n in (2, 7, 20, 90)]).astype(float)
    label = ((rows[:, 1] * rows[:, 2] + draw.integers(0, 30, 500) > 50) ^ (rows[:, 3] > 70)).astype(float)
    count = draw.integers(1, 5, 500)
    table = spark.createDataFrame([(r, v) for r, v, n in zip(rows.tolist(), label.tolist(), count) for _ in range(n)],
                                  "row array<double>, label double").select(array_to_vector("row").alias("features"), "label")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(table.coalesce(1))
    mine = sum(_values(tree, rows) for tree in fit_trees(rows, label, count.astype(float)))
    theirs = model.transform(table.distinct()).select("features", "probability").collect()
    chance = {tuple(r["features"]): r["probability"][1] for r in theirs}
    assert [chance[tuple(r)] for r in rows.tolist()] == pytest.approx((1 / (1 + np.exp(-2 * mine))).tolist(), abs=1e-9)


def test_overlapping_spans_are_hidden_as_one(spark):
    # A made-up phone number that holds four groups like an IP address.
    table = spark.createDataFrame([("at +33 1.23.45.67.89, a@b.c",)], "text string")
    assert redact(table).first()["text"] == "at [phone], [email]"


def test_leaks(spark):
    draw = random.Random(4)
    items = [[f"i{draw.randrange(500)}" for _ in range(draw.randint(12, 50))] for _ in range(30)]
    fill = lambda: [f"t{draw.randrange(500)}" for _ in range(draw.randint(0, 80))]
    rows = []
    for k in range(60):
        item = list(items[k % 30])
        for _ in range(len(item) // 10):
            item[draw.randrange(len(item))] = "edited"
        rows.append((k, " ".join(fill() + item + fill()), "x"))
    clean = [(100 + k, " ".join(fill()), "x") for k in range(40)] + [(200, None, "x"), (201, "", "x")]
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(98, None), (99, "never used")],
                                      "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows + clean, "doc_id long, text string, edits string"), benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert pairs <= {(k, k % 30) for k in range(60)}
    assert len(pairs) >= 58


def _distance(item, text):
    """The fewest edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        before, row = row, [k]
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (word != other), before[j] + 1, row[-1] + 1))
    return min(row)


def test_leaks_of_any_length(spark):
    draw = random.Random(12)
    word = lambda: f"v{int(draw.paretovariate(0.6)) % 3_000}"
    items = {k: [word() for _ in range(n)] for k, n in enumerate([1, 2, 3, 4, 4, 5, 9, 30, 120, 250, 250, 500, 500, 1_000])}
    items[0], items[1] = ["Onlyhere"], ["two", "words"]
    rows = {}
    for k in range(56):
        text = list(items[k % 14])
        for _ in range(int(0.2 * len(text))):
            place, kind = draw.randrange(len(text)), draw.randrange(3)
            text[place:place + (kind != 1)] = [] if kind == 2 else [word()]
        rows[k] = [word() for _ in range(draw.randint(0, 40))] + text + [word() for _ in range(draw.randint(0, 40))]
    table = lambda texts, name: spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], f"{name} long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_leaks(table(rows, "doc_id"), table(items, "item_id")).collect()}
    true = {(d, i): _distance(item, [w.lower() for w in text]) for d, text in rows.items() for i, item in
            ((i, [w.lower() for w in item]) for i, item in items.items()) if len(item) <= 2 * len(text)}
    true = {pair: edits for pair, edits in true.items() if edits <= int(0.2 * len(items[pair[1]]))}
    assert found.keys() <= true.keys()
    assert all(found[pair] >= true[pair] for pair in found)
    assert {pair for pair in true if len(items[pair[1]]) < 5 or len(items[pair[1]]) > 100} <= found.keys()
    assert len(found) >= 0.95 * len(true)


def test_quality(spark):
    draw = random.Random(6)
    rows = [(k, " ".join(draw.choice(["bad!!", "word"] if k % 3 == 0 else ["good", "word", "fine"]) for _ in range(30)), "s")
            for k in range(300)]
    table = spark.createDataFrame(rows + [(400, None, None), (401, "", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(200)] + [(400, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["accepted"] for r in score_quality(table, train_quality_model(table, labels)).collect()}
    assert [got[k] for k in range(200, 300)] == [k % 3 > 0 for k in range(200, 300)]
    assert got[400] is False
    kept = keep_good(table, train_quality_model(table, labels))
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, good in got.items() if good}
    assert train_quality_model(table, labels.limit(0)) is None


def test_empty_tables(documents):
    none = documents.limit(0)
    assert remove_repeated_passages(none).count() == jaccard_components(none).count() == 0
    assert find_leaks(none, none.withColumn("item_id", F.col("doc_id"))).count() == find_personal_data(none).count() == 0
    assert score_quality(none, None).count() == 0


def test_functions_for_tasks_stay_small_after_local_use():
    wordcodes.split_words(pa.array(["one two three"]))
    sent = cloudpickle.dumps(wordcodes.split_words)
    assert len(sent) < 100_000
    assert cloudpickle.loads(sent)(pa.array(["one two three"])).first.tolist() == [0, 3]
