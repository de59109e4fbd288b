"""Corpus operators on small made-up rows: brute-force comparisons and odd input."""

import base64
import hashlib
import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from starforge.llm import (
    decontamination,
    main_text,
    mixing,
    nearest,
    personal_data,
    repeated_spans,
    sharding,
    simhash,
    warc,
)

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, size string"


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None if text is None else len(text), "own key", "own size")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with exact and near copies, nulls, blanks, a long text and a repeated row."""
    rng = random.Random(3)
    rows = [row(i, " ".join(sentence(rng, 9) for _ in range(rng.randint(3, 9))), source="abc"[i % 3]) for i in range(60)]
    rows += [row(100, rows[0][1]), row(101, rows[1][1] + " Extra."), row(102, None), row(103, ""), row(104, " \n\t ")]
    rows += [row(105, sentence(rng, 4000), None, None), rows[5], row(None, "Nobody's words."), row(106, "One")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id = -1")


def test_differencing_balances_better_than_dealing():
    rng = random.Random(1)
    sizes = {i: rng.randint(1, 1000) for i in range(200)}
    bins = sharding.difference(sizes, 7)
    totals = Counter()
    for item, k in bins.items():
        totals[k] += sizes[item]
    assert set(bins) == set(sizes) and max(totals.values()) - min(totals.values()) <= 2


def test_shards_are_whole_and_gapless(docs, nothing):
    rows = sharding.balanced_shards(docs, n_shards=3).collect()
    assert len(rows) == docs.count() and "own key" in {r["key"] for r in rows}
    slots, shards_of = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        shards_of[r["text"] or ""].add(r["shard"])
        assert r["size"] == len((r["text"] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())
    assert sharding.balanced_shards(nothing).count() == 0


def test_near_duplicates_equal_all_pairs(docs, nothing):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r["print"] & (2**64 - 1) for r in rows}
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 4:
            root[top(a)] = top(b)
    least = {}
    for r in rows:
        if r["doc_id"] is not None:
            k = top(r["print"] & (2**64 - 1))
            least[k] = min(least.get(k, r["doc_id"]), r["doc_id"])
    assert len(rows) == docs.count()
    assert all(r["component_id"] == least.get(top(r["print"] & (2**64 - 1))) for r in rows)
    assert {r["component_id"] for r in rows if r["doc_id"] in (102, 103, 104)} == {102}
    kept = [r["doc_id"] for r in simhash.one_of_each_group(docs).collect()]
    assert 100 not in kept and kept.count(5) == 1 and None in kept
    assert len(kept) == len({top(p) for p in prints})
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_one_row_of_each_group_stays_without_ids_too(spark):
    rng = random.Random(13)
    one, two, three = (sentence(rng, 40) for _ in range(3))
    rows = [row(None, one), row(None, one), row(7, two), row(7, two), row(None, two), row(7, three)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == {(None, one): 1, (7, two): 1, (7, three): 1}


def test_balls_of_half_the_radius_find_every_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 40, dtype="u8")
    prints = np.unique(np.concatenate([base] + [base ^ simhash.flips(64, 1)[rng.integers(1, 65, 40)] for _ in range(3)]))
    prints = np.unique(np.concatenate([prints, prints ^ np.uint64(0b1110000001)]))
    a, b = simhash.meeting(prints, np.zeros(len(prints), int), 64, 4, 0, 1)
    near = {(i, j) for i, j in combinations(range(len(prints)), 2) if int(prints[i] ^ prints[j]).bit_count() <= 4}
    found = simhash.forest(len(prints), a, b)
    wanted = simhash.forest(len(prints), *np.array(sorted(near)).T)
    assert (found == wanted).all()


def test_contamination_finds_windows(spark, docs, nothing):
    rng = random.Random(9)
    passage, short = sentence(rng, 14), "Tiny question"
    items = spark.createDataFrame([(1, passage), (10, short), (2, None), (3, "..."), (1, passage)], "item_id long, text string")
    words = passage[:-1].split()
    texts = [
        row(1, "Before. " + " ".join(words[2:13]).upper() + " after"),
        row(2, " ".join(words[:9]) + " stop " + " ".join(words[9:])),
        row(3, "a TINY, question? and tiny question"),
        row(4, None),
        row(5, passage + " " + passage),
    ]
    table = spark.createDataFrame(texts, DOCS)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in decontamination.contamination(table, items).collect()}
    assert got == {1: (13, 11, 1), 2: (15, 0, 0), 3: (6, 4, 1), 4: (0, 0, 0), 5: (28, 28, 1)}
    near = {r["doc_id"]: r["n_near"] for r in decontamination.contamination(table, items).collect()}
    assert near[2] == 1 and near[4] == 0
    assert {r["doc_id"] for r in decontamination.clean_of_benchmark(table, items).collect()} == {2, 4}
    assert decontamination.contamination(nothing, items).count() == 0
    assert decontamination.contamination(docs, items.where("item_id = -1")).where("contaminated").count() == 0


def test_mix_meets_targets(docs, nothing):
    rows = mixing.words_taken(docs, block=8).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(lambda: [0, 0.0])
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by_source[r["source_size"]][0] += r["taken"]
        by_source[r["source_size"]][1] = r["target"]
    assert all(abs(taken - target) <= 16 for taken, target in by_source.values())
    assert sorted(map(tuple, mixing.words_taken(docs, block=8).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.words_taken(nothing).count() == 0 and mixing.mixed_documents(nothing).count() == 0


def test_mix_holds_the_text_of_its_blocks(docs, nothing):
    pieces, drawn = mixing.mixed(docs, block=8, n_shards=4)
    mix = mixing.packed(docs, pieces, drawn).collect()
    place = ["shard", "source_no", "slot", "block"]
    assert Counter(tuple(r[c] for c in place) for r in mix) == Counter(tuple(r[c] for c in place) for r in drawn.collect())
    streams, text = defaultdict(list), {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in sorted(pieces.where("size > 0").select("source_no", "start", "doc_id").distinct().collect()):
        streams[r["source_no"]] += text[r["doc_id"]].split()
    assert {r["shard"] for r in mix} == {0, 1, 2, 3}
    assert all(r["text"].split() == streams[r["source_no"]][8 * r["block"] : 8 * r["block"] + 8] for r in mix)
    assert mixing.packed(nothing, *mixing.mixed(nothing)).count() == 0


def test_words_taken_are_those_in_the_packed_mix(spark):
    """Each made-up word belongs to one document, so the packed text itself tells what was taken."""
    rng = random.Random(31)
    texts = [row(i, "\n ".join(f"w{i}" for _ in range(rng.choice((1, 7, 30, 300)))), source="aab"[i % 3]) for i in range(90)]
    table = spark.createDataFrame(texts, DOCS)
    pieces, drawn = mixing.mixed(table, block=16)
    mix = mixing.packed(table, pieces, drawn)
    held = Counter(word for r in mix.collect() for word in r["text"].split())
    assert {r["doc_id"]: r["taken"] for r in mixing.counted(pieces, mix).collect()} == {i: held[f"w{i}"] for i in range(90)}


def test_permutation_of_very_many_blocks(spark):
    few = spark.range(5000).select(mixing.permuted(F.col("id"), F.lit(5000), F.lit(3)).alias("place"))
    assert sorted(r["place"] for r in few.collect()) == list(range(5000))
    n = 20_000_000_000
    many = spark.range(n - 1000, n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("place")).collect()
    assert len({r["place"] for r in many}) == 1000 and all(0 <= r["place"] < n for r in many)


def test_targets_reshare_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.targets(sizes, (5, 2, 1)).collect()}
    assert got["a"] == 30 and got["b"] == pytest.approx(970 * 2 / 3) and got["c"] == pytest.approx(970 / 3) and got[None] == 0


def test_repeated_passages_stay_once(spark, docs, nothing):
    rng = random.Random(4)
    passage = " ".join(sentence(rng, 12) for _ in range(5))
    one_long = sentence(rng, 55)
    texts = [row(i, f"{sentence(rng, 8)}\n{passage}\n{sentence(rng, 30)}") for i in (4, 2, 9)]
    texts += [row(i, f"{sentence(rng, 8)}\n{one_long}\n{sentence(rng, 8)}") for i in (20, 21)]
    texts += [row(30, "Short line. " + sentence(rng, 20)), row(31, "Short line. " + sentence(rng, 20)), row(32, None)]
    table = spark.createDataFrame(texts, DOCS)
    got = {r["doc_id"]: r for r in repeated_spans.without_repeats(table).collect()}
    before = {t[0]: t[1] for t in texts}
    assert [i for i in before if got[i]["text"] == before[i]] == [2, 20, 30, 31, 32]
    assert all(got[i]["text"] == before[i].replace(passage + "\n", "") for i in (4, 9))
    assert got[21]["text"] == before[21].replace(one_long + "\n", "")
    assert repeated_spans.without_repeats(docs).count() == docs.count()
    assert repeated_spans.without_repeats(nothing).count() == 0


def test_repeats_without_full_stops_and_under_one_id(spark):
    """Passages pasted into the middle of endless sentences; two different texts with the same id."""
    rng = random.Random(21)
    plain = lambda n: sentence(rng, n)[:-1].lower()
    found = 0
    for _ in range(200):
        passage = plain(60)
        shared = [
            {"".join(parts[a : b + 1]).strip() for a, b in spans}
            for parts, spans in (repeated_spans.runs(f"{plain(rng.randint(5, 40))} {passage} {plain(30)}") for _ in range(2))
        ]
        found += bool(shared[0] & shared[1])
    assert found >= 195
    text = f" {plain(40)}.\n{plain(7)}  {plain(90)}! x\n\n"
    assert "".join(repeated_spans.sentences(text)) == text
    common, own = (" ".join(sentence(rng, 12) for _ in range(4)) for _ in range(2))
    table = spark.createDataFrame([row(1, common), row(2, common), row(2, own)], DOCS)
    assert sorted(r["text"] for r in repeated_spans.without_repeats(table).collect()) == sorted(["", common, own])


def test_runs_of_many_texts_are_handed_on_in_small_batches():
    """A batch of long texts has far more runs than texts; two equal passages have one hash in any of them."""
    rng = random.Random(22)
    passage = " ".join(sentence(rng, 9) for _ in range(4))
    texts = [" ".join(sentence(rng, 9) for _ in range(100)) for _ in range(200)]
    texts += [f"\u3000{passage}\n{texts[0]}", f"{texts[1]}\n{passage}", " \n", "One"]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["doc", "words", "text"])
    out = list(repeated_spans._hashed_runs([batch]))
    assert max(b.num_rows for b in out) < sum(b.num_rows for b in out) / 3
    docs_of, spans = defaultdict(set), defaultdict(set)
    for r in (r for b in out for r in b.to_pylist()):
        first, more = divmod(r["span"], repeated_spans.LENGTHS)
        text = " ".join(texts[r["doc"]].split()[first : first + more + 1])
        docs_of[r["run"], r["more"]].add(text)
        spans[text].add(r["doc"])
    assert all(len(found) == 1 for found in docs_of.values()) and len(docs_of) == len(spans)
    assert {200, 201} in spans.values() and {0, 200} in spans.values()


def test_personal_data_and_words_that_disclose_it(spark, nothing):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(5)
    texts = [f"{sentence(rng, 12)} ask zorblatt at jo@made-up.example {sentence(rng, 12)}" for _ in range(4)]
    texts += ["Only zorblatt was here", "+49 (0)30 1234567 and 4111 1111 1111 1111 or 4111 1111 1111 1112", "10.0.0.256 10.0.0.7", None, ""]
    table = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], DOCS)
    got = personal_data.personal_spans(table).select("doc_id", "text", "base", "spans", personal_data.redacted("text", "spans").alias("clean"))
    rows = {r["doc_id"]: r for r in got.collect()}
    assert [[s["kind"] for s in rows[i]["base"]] for i in (0, 4, 5, 6, 7, 8)] == [["email"], [], ["phone", "card"], ["ip"], [], []]
    assert rows[4]["clean"] == "Only <term> was here" and "jo@" not in rows[0]["clean"]
    assert all(r["text"][s["start"] : s["end"]] == s["value"] for r in rows.values() for s in r["spans"])
    assert personal_data.personal_spans(nothing).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>žluťoučký</p>\r\n\r\n" * 9000
    pages = [(5, "http://a.example/ü", long), (3, None, long), (7, "x", "<b>1</b>"), (8, "y", None), (9, "z", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, str(tmp_path / "archives"), least_bytes=1)
    got = {r["page_id"]: r for r in warc.read_archives(files, str(tmp_path / "archives")).collect()}
    assert len(got) == 5
    for page, url, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = page == 5
        assert tuple(got[page]) == (page, url, len(payload), digest, "revisit" if again else "response", 3 if again else None)
    empty = warc.write_archives(table.where("page_id = 0"), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_repeated_pages_are_archived_as_often_as_they_come(spark, tmp_path):
    pages = [(1, "a", "<p>one</p>")] * 3 + [(2, "b", "<p>one</p>")] * 2 + [(None, None, None)] * 2
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, str(tmp_path / "archives"))
    got = Counter((r["page_id"], r["record_type"]) for r in warc.read_archives(files, str(tmp_path / "archives")).collect())
    assert got == {(1, "response"): 3, (2, "revisit"): 2, (None, "response"): 2}


def test_main_text():
    side = '<nav><a href="/">Home page</a></nav><div class="cookie-notice">We use cookies on this site, please agree</div>'
    story = "<h1>A &amp; B</h1><p>First  <b>bold</b>\n line<p>Second line of the story, long enough<br>to count"
    tail = '<section id="comments"><p>Great read, thank you so much for this story</p></section><footer>&copy; us</footer>'
    wanted = "A & B\nFirst bold line\nSecond line of the story, long enough to count"
    assert main_text.main_text(f"<html><body>{side}<article>{story}</article>{tail}</body></html>") == wanted
    assert main_text.main_text(f'<body>{side}<div class="story">{story}</div>{tail}<script>var x="</p>"</script>') == wanted
    assert [main_text.main_text(x) for x in (None, "", "<p>", "just text")] == ["", "", "", "just text"]


def test_main_text_of_sloppy_pages():
    """Left-out head tags, a form around the page, a paragraph about social matters, stray end tags."""
    story = "<p>First line of a story that is long enough to count.</p><p class='social issues'>Second line, on society.</p>"
    wanted = "First line of a story that is long enough to count.\nSecond line, on society."
    search = '<form action="/find"><label>Find</label><input name="q"><button>Go</button></form>'
    for page in (
        f"<html><head><title>Page title</title><body><article>{story}</article>",
        f"<html><head><title>Page title</title><article>{story}</article>",
        f"<title>Page title</title><article>{story}</article>",
        f"<body><form id='page'>{search}<article>{story}</article><input type='hidden'></form></body>",
        f"<body>{search}<article>{story}</article></body>",
    ):
        assert main_text.main_text(page) == wanted
    start = time.monotonic()
    assert main_text.main_text("<b>" * 20_000 + "</i>" * 20_000 + "text") == "text"
    assert time.monotonic() - start < 5


def test_main_text_of_several_sections_without_a_landmark():
    rng = random.Random(11)
    parts = [[sentence(rng, 50) for _ in range(5)] for _ in range(3)]
    sections = "".join("<section>" + "".join(f"<p>{p}</p>" for p in part) + "</section>" for part in parts)
    links = "<div>" + "".join(f'<p><a href="/{i}">Page {i}</a></p>' for i in range(9)) + "</div>"
    wanted = "\n".join(p for part in parts for p in part)
    assert main_text.main_text(f"<body><div>{sections}</div></body>") == wanted
    assert main_text.main_text(f"<body>{links}<div>{sections}</div></body>") == wanted
    assert main_text.main_text(f"<body><div>{links}<div>{sections}</div></div></body>") == wanted
    flat = "".join(f"<p>{p}</p>" for p in parts[0])
    assert main_text.main_text(f"<body>{flat}<p>Some <b>bold</b> words</p></body>") == "\n".join([*parts[0], "Some bold words"])


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)).astype("f4")
    vectors[100:160] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [1.0, None]), (3005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest.neighbours(table).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    exact = vectors.astype("f8")
    hits = 0
    for q in range(0, 3000, 20):
        score = (exact * exact[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(3000), -score)) if i != q][:20]
        hits += len(set(best) & set(found[q]))
    assert hits / (150 * 20) >= 0.9
    assert nearest.neighbours(table.where("vec_id < 0")).count() == 0


def test_whole_pipeline(spark, data_dir, tmp_path):
    """On a small corpus and on one without documents."""
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {(r["doc_id"], r["text"]) for r in documents.collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len({r["doc_id"] for r in rows}) < len(texts)
    assert all((r["doc_id"], r["text"]) in texts for r in rows)
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
