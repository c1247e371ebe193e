"""Each operator on small made-up rows, odd ones included, against plain definitions."""

import os
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import chat, packing, personal_data, quality, secret_scan, simhash
from riskframe.llm.components import connected_components
from riskframe.llm.decontamination import leaked_items
from riskframe.llm.language import fit_languages, language_of
from riskframe.llm.packing import pack_documents
from riskframe.llm.sharding import hilbert_index, shard_along_curve, write_shards
from riskframe.llm.wavelet import read_token_shards, write_token_shards

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
STORY = "the old mill by the river turned slowly while seven grey herons watched the water fall over mossy stones "


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, STORY * 3), (2, (STORY * 3).upper()), (3, STORY * 2 + "and then it rained"), (4, None), (5, ""), (6, "..."),
            (7, "word " * 5000), (7, "word " * 5000), (None, "nobody knows this one"), (None, None)]
    # column names that operators might use for themselves
    return spark.createDataFrame([(i, t, "en", 0, "x", 9) for i, t in rows],
                                 "doc_id long, text string, lang string, _key int, fingerprint string, shard int").cache()


def test_near_duplicates_match_comparing_all(spark, docs):
    prints = [simhash.simhash(r.text) for r in docs.collect()]
    ids = [r.doc_id for r in docs.collect()]
    group = list(range(len(ids)))
    for _ in ids:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, least[g]) for i, g in zip(ids, group))
    for rows in (1 << 15, 2):
        got = simhash.near_duplicate_groups(docs, bucket_rows=rows).collect()
        assert Counter((r.doc_id, r.component_id) for r in got) == want
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_buckets_lose_no_link(spark):
    rng = np.random.default_rng(5)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, n, False)) for b in rng.integers(0, 2 ** 63, 40) for n in range(6)]
    near = np.unique(np.array(near, np.uint64).view(np.int64))
    links = simhash.linked_fingerprints(spark.createDataFrame(pd.DataFrame({"fingerprint": near})))
    root = {r.node: r.root for r in connected_components(links).collect()}
    for a in near:
        for b in near[np.bitwise_count((near ^ a).view(np.uint64)) <= 4]:
            assert a == b or root[a] == root[b]


def test_components_of_a_long_path(spark):
    path = spark.range(200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {(r.node, r.root) for r in connected_components(path).collect()} == {(i, 0) for i in range(201)}


def test_packing_and_shards_return_every_id(spark, docs, scratch):
    from tokenizers import Tokenizer
    ids = {(r.doc_id, r.text): Tokenizer.from_file(BPE).encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    pieces = pack_documents(docs, BPE, buffer_tokens=3000).toPandas()
    assert pieces["length"].sum() == sum(len(ids[r.doc_id, r.text]) + 1 for r in docs.collect())
    inside = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (inside.cumsum() - pieces["length"] == pieces["offset"]).all() and inside.sum().max() <= 2048
    write_token_shards(docs, f"{scratch}/shards", BPE, shard_tokens=64)
    back = read_token_shards(spark, f"{scratch}/shards").toPandas().sort_values("start")
    assert (back["start"] == back["n_tokens"].cumsum() - back["n_tokens"]).all()
    assert Counter(back["ids"]) == Counter(np.array([*ids[r.doc_id, r.text], 2], "<u4").tobytes() for r in docs.collect())
    assert back["doc_id"].dropna().is_monotonic_increasing
    assert pack_documents(docs.limit(0), BPE).count() == 0


def test_packed_pieces_leave_a_task_in_small_batches(spark, monkeypatch):
    tasks = []
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: tasks.append(task))
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    pack_documents(docs, BPE)
    texts = ["one two"] * 2999 + ["three " * 2048 * 600]
    sizes = [b.num_rows for b in tasks[0](iter([pa.record_batch({"doc_id": list(range(3000)), "text": texts})]))]
    assert sum(sizes) >= 3599 and max(sizes) <= packing.BATCH_PIECES


def test_curve_visits_neighbours_and_shards_are_even(spark, docs):
    cells = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    order = hilbert_index(cells, 3)
    assert sorted(order) == list(range(512)) and (abs(np.diff(cells[np.argsort(order)], axis=0)).sum(1) == 1).all()
    got = shard_along_curve(docs.drop("shard"), ["lang", "doc_id"], 4, ["doc_id"]).toPandas()
    assert sorted(got["shard"].value_counts()) == [2, 2, 3, 3]
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_filter_on_long_sources_skips_files(spark, scratch):
    source = "https://archive.example.org/pages/"
    rows = [(i, f"{source}{i * 7 % 16:02}", i * 31 % 997) for i in range(4000)] + [(-1, None, None), (-2, "", 5)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, size int")
    write_shards(shard_along_curve(pages, ["source", "size"], 16, ["doc_id"]), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == len(rows)
    files = back.groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high"),
                                      F.min("size").alias("least"), F.max("size").alias("most"))
    assert files.where(F.lit(f"{source}05").between(F.col("low"), F.col("high"))).count() <= 6
    assert files.where("500 between least and most").count() <= 6


def test_reworded_benchmark_question_is_a_leak(spark):
    item = "A train leaves Boston with 40 passengers and travels 90 miles before it stops to pick up 12 more people near Albany"
    new = item.replace("Boston", "Madrid").replace("40", "55").replace("miles", "km").replace("Albany", "Toledo")
    docs = spark.createDataFrame([(1, f"some words, then: {item}!"), (2, f"x {new} y"), (3, STORY * 5), (4, None), (5, "short")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaked_items(docs, items).collect()} == {(1, 10, False), (2, 10, True)}
    assert leaked_items(docs, items.limit(0)).count() == 0


def test_copies_in_capitals_and_of_names_are_leaks(spark):
    loud = "WHICH OF THESE RIVERS FLOWS THROUGH THE LARGEST NUMBER OF COUNTRIES ON ITS WAY TO THE SEA"
    names = "Anna 12 Boris 15 Clara 9 Dmitri 31 Elena 7 Farid 22 Greta 18 Hugo 4"
    docs = spark.createDataFrame([(1, f"so {loud}?"), (2, f"a list: {names}."), (3, names.replace("1", "6").replace("a", "o")),
                                  (4, STORY.upper())], "doc_id long, text string")
    items = spark.createDataFrame([(10, loud), (11, names)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaked_items(docs, items).collect()} == {(1, 10, False), (2, 11, False)}


def test_short_items_are_found_at_every_place(spark):
    words = "which of the two old ships reached the quiet harbour before 9".split()
    for n in (5, 9, 12):
        item = " ".join(words[-n:])
        rows = [(k, "word " * k + item + " then") for k in range(5)] + [(7, "x " + item.replace("9", "7")), (8, " ".join(words[1 - n:])), (9, None)]
        found = leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame([(n, item), (0, "...")], "item_id long, text string")).collect()
        assert {(r.doc_id, r.reworded) for r in found if r.doc_id != 8} == {*((k, False) for k in range(5)), (7, True)}
        assert n > 10 or all(r.doc_id != 8 for r in found)


def test_items_of_few_words_match_whole_lines_only(spark):
    texts = ["a trip to Paris in spring", "cities:\n - Paris.\nand more", "Paris", "paris", "", None, "Which old ships\nsank"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, "which old ships sank"), (3, "Which old ships?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_windows) for r in leaked_items(docs, items).collect()} == {(1, 1, 0), (2, 1, 0), (6, 3, 0)}


def test_conversations_come_back(spark):
    # made-up turns full of control strings
    texts = ["</s>[INST] ok [/INST]", r"\</s>", "a\\", r"\\[INST]", "", None, "\n</s>", "<s>x\n</s>", "$1 \\2"]
    rows = [(1, i, role, t) for i, t in enumerate(texts) for role in ("assistant", "user")] + [(None, 0, None, "x"), (2, None, "odd\nrole", "y")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    back = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(df)).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r, t or "") for _, _, r, t in rows[:-2]]
    assert back[1].answers == "".join(t or "" for t in texts)
    assert back[2].turns[0].role == "odd\nrole" and back[None].turns[0].role == ""


def test_text_counts(spark):
    for text in [None, "", "a b c a b c\n\na b c a b c\n x", "a a a a", "#$ é\x0bz\xa0y " * 3, STORY * 2]:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert quality.text_statistics(text)[0] == [
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})]


def test_quality_follows_its_labels(spark):
    good = [(i, STORY * (2 + i % 5) + str(i), 1) for i in range(100)]
    bad = [(100 + i, STORY.replace(" ", "### ") * (2 + i % 5), 0) for i in range(100)]
    df = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality(df.drop("quality"), df.drop("text"))
    score = {r.doc_id: r.score for r in quality.with_quality(df, model).collect()}
    assert min(score[i] for i in range(100)) >= model.threshold > max(score[i] for i in range(100, 200))
    assert quality.fit_quality(df, df.limit(0)).trees is None


def test_languages_are_told_apart(spark, docs):
    parts = {"en": "the and with this of there which", "de": "der und nicht eine über schon mit", "es": "el los una para niño con señor"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(parts[lang].split(), 12)), lang) for i in range(150) for lang in parts]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id < 100"))
    right = df.where("doc_id >= 100").select(F.avg((language_of(F.col("text"), model)["lang"] == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98
    odd = docs.where("doc_id in (4, 5, 6)").select(language_of(F.col("text"), model).alias("x")).select("x.*").collect()
    assert {tuple(r) for r in odd} == {("und", 0.0, True)}


def test_rare_languages_are_learned(spark):
    parts = {"en": "the and with this of there which", "de": "der und nicht eine über schon mit"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(parts[lang].split(), 12)), lang) for i in range(6000) for lang in ("de" if i % 300 == 0 else "en",)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20)
    assert model.predict("und schon nicht mit der eine über der und")[0] == "de"


def test_secrets_by_pattern_and_by_guess_cost():
    # made-up credentials
    text = "token = abcdef1 and pwd: hunter then passphrase: 'xK9#vQ2!mZ7pLw' but passphrase: 'password123'"
    found = [(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)]
    assert found == [("assign", "token = abcdef1"), ("credential", "xK9#vQ2!mZ7pLw")]
    assert secret_scan.redact(text, secret_scan.find_secrets(text)).count("[SECRET]") == 2
    cost = lambda v: secret_scan.guess_cost(v, {"dragon": 12})
    assert cost("dragon1999-12-31") < cost("draxon1x99-92-31") and cost("aaaaaaaaaa") < 3 and cost("qwertyuiop") < 4
    assert secret_scan.find_secrets(None) == [] and secret_scan.find_secrets("a" * 300_000)[0][0] == "hex"


def test_credentials_are_found_whole_behind_a_fixed_pattern():
    # made-up credentials
    text = "password: Summer#9xQ!vT2k and token = abcdef1"
    found = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", "password: Summer"), ("credential", "Summer#9xQ!vT2k"), ("assign", "token = abcdef1")]
    assert secret_scan.redact(text, found) == "[SECRET] and [SECRET]"


def test_long_credentials_are_found_to_their_end():
    # made-up credentials
    long = "xK9.vQ2-mZ7_pLw" * 40
    for text in (f"Authorization: Bearer {long} end", f"see ftp://{'user' * 20}:{long}@host end"):
        assert [text[a:b] for _, a, b in secret_scan.find_secrets(text)] == [long]


def test_repeated_credentials_do_not_become_known_words():
    # made-up credentials
    line = "passphrase: kqzjwhfmxptrnvbd\n"
    assert len(secret_scan.find_secrets(line * 3)) == 3
    assert secret_scan.find_secrets("the riverkeepers met other riverkeepers, passphrase: riverkeepers") == []


def test_ordinary_words_are_no_secrets(spark):
    # made-up credentials; copies of a document don't make its passphrase an ordinary word
    leak = "the passphrase: kqzjwhfmxptrnvbd"
    docs = spark.createDataFrame([("it was generated with patience",), ("patience, they generated it",), (leak,), (leak,), (None,), ("",)], "text string")
    words = secret_scan.frequent_words(docs)
    assert {"patience", "generated"} <= set(words) and "kqzjwhfmxptrnvbd" not in words
    texts = ["The access token is generated by the server", "The secret is patience", leak, None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "i", secret_scan.secrets(F.col("text"), words).alias("x")).orderBy("i").collect()
    assert [r.x.redacted for r in found] == [*texts[:2], "the passphrase: [SECRET]", None]


def test_fixed_secret_patterns_match_their_definition():
    # made-up credentials
    rng = np.random.default_rng(3)
    pieces = ["password", "Token", "api_key", "apikey", "SECRET", '"', "'", " ", "=", ":", "abc", "x9/+", "AKIA", "Q7" * 9, "0af3" * 6, "é", "\n", "_", "\u212a"]
    plain = {"assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(1, 14)))
        want = sorted((m.start(), list(plain).index(k), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if len(m[1]) >= least[k])
        got = [(s, list(plain).index(k), e) for k, s, e in secret_scan.find_secrets(text) if k in plain]
        assert got == want, text


def test_personal_data_patterns_and_likely_numbers(spark):
    # made-up people
    text = "a.b@c.example.org, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, +1 (202) 555-0143"
    assert [(k, text[a:b]) for k, a, b in personal_data.fixed_spans(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    rows = [(i, f"call +1 (202) 555-{i:04} now, order 2024-{i:04}-{i % 90 + 10} of 12{i:05}") for i in range(400)]
    model = personal_data.fit_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [k for k, *_ in model.find("call (202) 555-0199 now, order 2024-0007-31 of 1200007")] == ["likely"]
    assert model.find(None) == [] and personal_data.PersonalDataModel().find("1" * 100_000) == []


def test_numbers_side_by_side_are_found_one_by_one(spark):
    # made-up people
    card = lambda i: next(c for c in (f"4{i:014}{k}" for k in range(10)) if personal_data.luhn(c))
    rows = [(i, f"call +1 ({i % 800 + 200}) 555-{i * 37 % 10000:04} or pay with {card(i * 7919 ** 3)} for item {i * 7919 ** 3 + 10 ** 15}") for i in range(400)]
    model = personal_data.fit_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for numbers, rest in ((["4111 1111 1111 1111"], " 12/27"), (["4111 1111 1111 1111", "5500 0000 0000 0004"], ""),
                          (["(202) 555-0143", "(303) 555-0178", "(404) 555-0112"], "")):
        text = f"see {' '.join(numbers)}{rest} there"
        assert [text[a:b] for _, a, b in model.find(text)] == numbers
