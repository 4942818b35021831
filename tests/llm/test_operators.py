"""Each operator on small rows, against plain Python, exact round trips or
held-out accuracy.  All texts, credentials and personal data are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargewell.llm import language, queries, url_rules
from chargewell.llm.decontaminate import contamination
from chargewell.llm.near_duplicates import near_duplicate_groups
from chargewell.llm.nearest import top_by_inner_product
from chargewell.llm.packing import packed_sequences
from chargewell.llm.personal_data import personal_spans, without_personal_data
from chargewell.llm.repeated_passages import repeated_passages
from chargewell.llm.secrets import secret_spans, without_secrets
from chargewell.llm.token_files import read_token_files, write_token_files
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, lang string, hits string, seed long"


def prose(seed: int, count: int, known: int = 4000) -> list[str]:
    chance = random.Random(seed)
    return [f"w{chance.randrange(known)}" for _ in range(count)]


ODD = [None, "", "   ", "one", "one", "two words", "x" * 50_000, "é " * 3000, "a\t b\n\n  c ", "İß 中文 🙂", "tab\ttab",
       "a b <|endoftext|> c", "it<|startoftext|>s  <|endoftext|>"]


def table(spark, texts, **more):
    """Documents with extra columns whose names clash with those of operators."""
    rows = [(i, t, more.get("source", lambda i: f"s{i % 3}")(i), None, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(got, want):
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_search_equals_brute_force(spark):
    chance = random.Random(1)
    vectors = [(i, [chance.gauss(0, 0.3) for _ in range(8)]) for i in range(900)]
    vectors += [(i, vectors[0][1]) for i in range(900, 1200)]  # one vector many times
    vectors += [(1200, None), (1220, [float("nan")] * 8), (1240, [1.0] * 7 + [None]), (1260, [0.5] * 3), (1261, [1e12] * 8), (1280, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("shard", F.lit(1))
    as_stored = [(r.vec_id, r.embedding) for r in df.collect()]
    found = top_by_inner_product(df, F.col("vec_id") % 20 == 0, 5)
    usable = [v for v in as_stored if v[0] != 1261]
    same(rows(top_by_inner_product(df.where("vec_id <> 1261"), F.col("vec_id") % 20 == 0, 5)),
         plain.nearest(usable, lambda i: i % 20 == 0, 5))
    assert found.count() > 0  # scores beyond 2**53 don't stop it
    assert top_by_inner_product(df.limit(0), F.lit(True)).count() == 0
    assert top_by_inner_product(df.where("vec_id < 3").union(df.where("vec_id < 3")), F.lit(True)).count() == 6  # repeated ids count once


def test_contamination_equals_plain_matching(spark):
    items = [(i, " ".join(prose(100 + i, 30))) for i in range(12)]
    items += [(12, " ".join(prose(100, 30)).upper()), (13, "short one here"), (14, None), (15, ""), (16, "solo"), (None, "an item without id")]
    texts = [" ".join(prose(i, 80) + (items[i % 12][1].split()[i % 5:i % 5 + 10 + i % 9]) + prose(i + 50, 40)) for i in range(40)]
    texts += [*ODD, "a short, one -- here!", "an item without id", items[3][1] * 3, "Solo"]
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("window", F.lit(1))
    got = rows(contamination(table(spark, texts), bench).drop("item_ids"))
    want = plain.contamination(list(enumerate(texts)), items)
    same(got, want)
    assert sum(r[5] for r in want) > 10
    assert contamination(table(spark, texts).limit(0), bench).count() == 0
    assert not contamination(table(spark, texts), bench.limit(0)).where("contaminated").count()


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_places_every_token_once(spark, capacity):
    texts = [" ".join(prose(i, 3 + 37 * i % 900)) for i in range(60)] + ODD
    file = queries.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    pieces = packed_sequences(table(spark, texts).repartition(3), file, capacity, with_ids=True).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(whole[p.doc_id]) and p.length == len(p.ids) and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        whole[p.doc_id] += p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    assert [whole[i] for i in range(len(texts))] == ids
    padding = 0
    for places in sequences.values():
        total = sum(length for _, length in places)
        assert total <= capacity and sorted(places)[0][0] == 0
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:]))
        padding += 0 if total & (total - 1) == 0 else capacity - total
    assert padding < 0.02 * sum(map(len, ids))


def test_url_rules_equal_plain_matching(spark):
    urls = ["http://a.example.net/en/1", "http://example.net/en", "https://EXAMPLE.net/en/?q#f", "http://net/", "http://net", "x://b.org/fr/a/b",
            "http://xexample.com/de/1", "http://example.com/de/", "http://example.com/de?/", "no scheme", None, "", "http://u:p@a.net:80/x",
            "http://a.net?b://c.org/fr/", "http://" + "a." * 300 + "net/" + "b/" * 300, "http://İ.net/\n/en/"]
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = url_rules.rule_table(spark, queries.URL_RULES)
    same(rows(url_rules.judged_urls(pages, rules)), [(i, *plain.judged(u, queries.URL_RULES)) for i, u in enumerate(urls)])
    assert {r.verdict for r in url_rules.judged_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_token_files_round_trip(spark, scratch_dir):
    texts = [" ".join(prose(i, 50)) for i in range(30)] + ODD
    file = queries.tokenizer_file("byte_bpe_50k.json")
    write_token_files(table(spark, texts).repartition(4), file, f"{scratch_dir}/files")
    tokenizer, at = Tokenizer.from_file(file), 0
    for i, row in enumerate(sorted(read_token_files(spark, f"{scratch_dir}/files", with_ids=True).collect())):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i, at, len(ids), ids)
        at += len(ids)
    write_token_files(table(spark, texts).limit(0), file, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out))
    judged = language.identified(docs.where(held_out), model, ["doc_id", "lang"])
    assert judged.where("lang_pred = lang").count() >= 0.98 * judged.where("lang is not null").count()
    odd = language.identified(table(spark, [*ODD, "12 + 3"]), model, ["doc_id", "text"]).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in odd)
    nothing = language.identified(docs.limit(3), language.learn_languages(docs.limit(0)), ["doc_id"])
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_secrets_equal_plain_matching_and_owners_decide(spark):
    copied, own = "password = 'hunter2hunter2'", "API_KEY: 9f8e7d6c5b4a39281706"
    texts = [f"x {copied} y {i}" for i in range(6)] + [f"é🙂 {own} z", "secret: token = abcdef", "token=abc", "AKIA" + "A1" * 9, "AKIAB",
             "f" * 24 + " " + "a" * 23, "passwd:" * 2000, "token = abcdefgh " * 300, *ODD]
    got = rows(secret_spans(table(spark, texts)))
    same([r[:5] for r in got], [(i, *plain.secrets(t)) for i, t in enumerate(texts)])
    clean = {r.doc_id: r.text for r in without_secrets(table(spark, texts)).collect()}
    assert clean[0] == texts[0] and clean[6] == "é🙂 <secret> z" and [clean[i] for i in range(len(texts) - len(ODD), len(texts))] == ODD


def test_secrets_of_few_owners_and_repositories_are_live(spark):
    texts = ["token = twoowners1"] * 2 + ["token = onehotowner"] * 101  # made up
    owners = spark.createDataFrame([(i, t, f"s{min(i, 1)}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id for r in secret_spans(owners).where("n_live > 0").collect()} == {0, 1}


def test_personal_data_equals_plain_matching(spark):
    texts = ["mail a.b@c.example.org, x@y", "a@b.com_x@y.org @z.org", "a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4 9999999999999.1.1.1",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "4111 1111 1111 1111 1111 1111", "+41 (0)44 123-45-67. +1 23", "5 4111111111111111",
             "é" * 9 + "a@b.cd", "a" * 100_000, "1." * 20_000, "a@" + "b." * 20_000 + "c", "1 " * 20_000, *ODD]
    got = rows(personal_spans(table(spark, texts)).drop("marked"))
    same([r[:6] for r in got], [(i, *plain.personal(t)) for i, t in enumerate(texts)])


def test_words_that_give_a_person_away(spark):
    texts = [f"{' '.join(prose(i, 9))} Quillfeather {' '.join(prose(i + 99, 2))} q@mail.example {' '.join(prose(i + 50, 9))}" for i in range(6)]
    texts += [f"{' '.join(prose(i + 200, 9))} write to p{i}@mail.example now" for i in range(9)]
    spans = {r.doc_id: r.spans for r in personal_spans(table(spark, texts)).collect()}
    at = texts[0].index("Quillfeather")
    assert f"term:{at}:{at + 12}" in spans[0] and all("term" not in spans[i] for i in range(6, 15))
    clean = {r.doc_id: r for r in without_personal_data(table(spark, [*texts, *ODD])).collect()}
    assert clean[0].text == texts[0].replace("Quillfeather", "<term>").replace("q@mail.example", "<email>")
    assert clean[6].text == texts[6].replace("p0@mail.example", "<email>") and clean[6].hits == "clash"
    assert [clean[15 + i].text for i in range(len(ODD))] == ODD


def test_names_far_from_an_address_are_marked_in_every_document(spark):
    texts = [f"q@mail.example {' '.join(prose(i, 60))} Quillfeather" for i in range(6)]
    texts += [f"{' '.join(prose(i + 200, 30))} p{i}@mail.example" for i in range(60)]
    texts += ["we met Quillfeather and QUILLFEATHER, not Quillfeathers or x-Quillfeather", "quillfeather@mail.example"]
    clean = {r.doc_id: r.text for r in without_personal_data(table(spark, texts)).collect()}
    assert clean[0] == texts[0].replace("Quillfeather", "<term>").replace("q@mail.example", "<email>")
    assert clean[66] == "we met <term> and <term>, not Quillfeathers or x-Quillfeather" and clean[67] == "<email>"


def test_documents_that_fit_are_seldom_cut(spark):
    chance = random.Random(4)
    texts = [" ".join(prose(i, int(chance.lognormvariate(5.5, 1)))) for i in range(1500)]
    pieces = packed_sequences(table(spark, texts).coalesce(1), queries.tokenizer_file("word_bpe_49k.json")).where("doc_tokens <= 4096")
    assert pieces.where("length < doc_tokens").select("doc_id").distinct().count() <= 0.1 * pieces.select("doc_id").distinct().count()


def test_passages_of_over_fifty_words(spark):
    passage = prose(1, 60)
    fuzzy = [w if i % 17 else "other" for i, w in enumerate(prose(2, 200))]
    texts = [prose(10, 90) + passage + prose(11, 40), prose(12, 33) + passage, passage + prose(13, 500), prose(14, 50) + prose(2, 200), fuzzy,
             prose(15, 80) + passage[:40], prose(16, 300)]
    found = repeated_passages(table(spark, [" ".join(t) for t in texts] + ODD[:6])).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(1, 0), (2, 0), (4, 3)}
    exact = next(r for r in found if r.doc_id == 1)
    assert (exact.start, exact.end, exact.other_start, exact.other_end) == (33, 93, 90, 150)
    assert repeated_passages(table(spark, ["a"]).limit(0)).count() == 0


def test_a_long_passage_hides_none_after_it(spark):
    long, short = prose(21, 600), prose(22, 60)
    texts = [long + prose(23 + i, 100) + short for i in range(2)]
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.start, r.end, r.other_start) for r in found} == {(0, 600, 0), (700, 760, 700)}


def test_passages_whose_parts_occur_earlier(spark):
    passage, other = prose(31, 55), prose(32, 70)
    texts = [prose(33, 30) + passage[:40] + prose(34, 30), prose(35, 30) + passage[15:] + prose(36, 30),
             prose(37, 20) + passage + prose(38, 20), prose(39, 10) + passage + prose(40, 50),
             other[20:50] + prose(41, 99) + other, prose(42, 9) + other]  # a part twice
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.start, r.end, r.other_doc_id, r.other_start) for r in found) == [(3, 10, 65, 2, 20), (5, 9, 79, 4, 129)]


def test_a_changed_passage_whose_parts_occur_earlier(spark):
    passage = prose(51, 240)
    changed = [w if i % 30 else "other" for i, w in enumerate(passage)]
    texts = [prose(60 + i, 20) + passage[38 * i:38 * i + 45] + prose(70 + i, 20) for i in range(6)]
    texts += [prose(80, 10) + passage + prose(81, 9), prose(82, 30) + changed]
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_doc_id, r.same_words) for r in found} == {(7, 6, 232)}


def test_a_changed_passage_between_documents_that_hold_parts(spark):
    passage = prose(51, 240)
    changed = [w if i % 30 else "other" for i, w in enumerate(passage)]
    parts = [prose(60 + i, 20) + passage[38 * (i % 6):38 * (i % 6) + 45] + prose(80 + i, 20) for i in range(12)]
    texts = parts[:6] + [prose(95, 10) + passage + prose(96, 9)] + parts[6:] + [prose(97, 30) + changed]
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(13, 6)} and sum(r.same_words for r in found) >= 200


def test_most_repeated_passages_are_found(spark):
    """Against all pairs: documents made of shared passages, cut and changed at random."""
    chance, shared = random.Random(9), [prose(500 + i, 300) for i in range(12)]
    texts, made = [], []
    for i in range(300):
        text, own = prose(1000 + i, 30), []
        for _ in range(2):
            source, size = chance.randrange(12), chance.randrange(40, 120)
            a = chance.randrange(300 - size)
            own.append((source, a, a + size, len(text)))
            text = text + [w if chance.random() > 0.02 else "new" for w in shared[source][a:a + size]] + prose(2000 + chance.randrange(1 << 20), 20)
        texts.append(text)
        made.append(own)
    wanted = set()
    for i, own in enumerate(made):
        for source, a, b, at in own:
            for j in range(i):
                for other, c, d, there in made[j]:
                    low, high = max(a, c), min(b, d)
                    if source == other and sum(x == y for x, y in zip(texts[i][at + low - a:at + high - a], texts[j][there + low - c:there + high - c])) >= 56:
                        wanted.add((i, at))
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    hit = {(i, at) for i, at in wanted if any(r.doc_id == i and r.start < at + 120 and r.end > at for r in found)}
    assert len(hit) >= 0.9 * len(wanted) > 200


def test_near_duplicates_equal_all_pairs(spark):
    chance = random.Random(5)
    base, texts = prose(3, 90), []
    for i in range(150):  # copies with changes, of which many lie near the threshold
        copy = list(base)
        for _ in range(i % 5):
            copy[chance.randrange(len(copy))] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(prose(i, 5 + i % 40)) for i in range(60)] + ["Same Text"] * 9 + ODD
    same(rows(near_duplicate_groups(table(spark, texts))), plain.groups(list(enumerate(texts))))
    twice = table(spark, texts[:20]).union(table(spark, texts[:20]))
    assert near_duplicate_groups(twice).where("kept").count() == near_duplicate_groups(table(spark, texts[:20])).where("kept").count()
    assert near_duplicate_groups(twice.limit(0)).count() == 0


def test_rows_keep_their_numbers_when_files_are_split_otherwise(spark, scratch_dir):
    texts = [f"{'long ' * i}API_KEY: 9f8e7d6c5b4a3928{i}" if i % 3 else f"{'plain ' * i}text" for i in range(40)]
    table(spark, texts).repartitionByRange(8, "doc_id").write.parquet(f"{scratch_dir}/docs")
    clean = without_secrets(spark.read.parquet(f"{scratch_dir}/docs"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # all files in one partition from now on
    try:
        assert all(r.text.endswith("<secret>" if r.doc_id % 3 else "text") for r in clean.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
