"""Each operator against a plain version of itself, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from granary.llm import decontamination, embeddings, jaccard, language, packing, passages, repeated_lines, suffixes, token_files, tokens, urls
from granary.llm.components import connected_components

DOCUMENTS = "doc_id bigint, text string, kept string, n_lines string"
SPACES = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


def corpus() -> list[tuple[int | None, str | None]]:
    """Invented documents: copies, near copies, shared passages and lines, and odd rows."""
    base, shared = prose(1, 160), " ".join(prose(2, 70))
    near = [w if i % 60 else "edited" for i, w in enumerate(base)]
    line = "All RIGHTS reserved here."
    texts = [" ".join(base), " ".join(near), " ".join(base), shared + " " + " ".join(prose(3, 90)), " ".join(prose(4, 40)) + "\n" + shared]
    texts += [f"{line}\n{' '.join(prose(5, 20))}\n  {line.lower()}\t", f"{' '.join(prose(6, 20))}\n{line}", None, "", " \n\t", "one two", "one two", "x " * 300, "x " * 200]
    return [(3 * i, text) for i, text in enumerate(texts)] + [(None, " ".join(base)), (6, " ".join(base))]


@pytest.fixture(scope="module")
def documents(spark):
    """The corpus with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", "b") for i, t in corpus()], DOCUMENTS).repartition(3).cache()


def earlier_windows(parts: dict, size: int) -> dict:
    """Per document, the positions inside windows that a smaller id has."""
    seen, gone = set(), {}
    for i in sorted(parts):
        windows = [tuple(parts[i][a : a + size]) for a in range(len(parts[i]) - size + 1)]
        gone[i] = {p for a, w in enumerate(windows) if w in seen for p in range(a, a + size)}
        seen.update(windows)
    return gone


def test_repeated_passages(documents):
    words = {i: re.findall(SPACES, t or "") for i, t in corpus() if i is not None}
    gone = earlier_windows(words, 50)
    rows = passages.remove_repeated_passages(documents).select("doc_id", "kept.*", passages.count_removed(F.col("kept")).alias("n")).collect()
    assert len(rows) == len(corpus()) and any(gone.values())
    for row in rows:
        own = gone.get(row.doc_id, ())
        text = words[row.doc_id] if row.doc_id is not None else re.findall(SPACES, corpus()[0][1])
        assert (row.n_words, row.n, row.text) == (len(text), len(own), " ".join(w for k, w in enumerate(text) if k not in own))


def test_repeated_bytes(documents):
    texts = {i: (t or "").encode() for i, t in corpus() if i is not None}
    gone = earlier_windows(texts, 50)
    for row in suffixes.remove_repeated_bytes(documents).select("doc_id", "kept.*").collect():
        text, own = texts.get(row.doc_id, texts[0]), gone.get(row.doc_id, ())
        assert bytes(row.text) == bytes(b for k, b in enumerate(text) if k not in own)
        assert sum(s["last"] - s["first"] for s in row.removed) == len(own)


def test_seeds_are_listed_once_for_a_document_and_found_again_in_its_text():
    # Made-up texts: periodic, blank and random ones, some too short to have a window, and one absent.
    rng = random.Random(8)
    texts = ["ab" * 3000, " " * 9000, "x" * 49, "", None, "".join(rng.choices("abcdé ", k=3000)), "ab" * 40 + "".join(rng.choices("xyz", k=900))]
    batch = pa.record_batch({"id": list(range(10, 10 + len(texts))), "text": texts})
    found = pa.Table.from_batches(suffixes._document_seeds(50)([batch])).to_pylist()
    assert len({(row["id"], row["seed"]) for row in found}) == len(found) and max(row["n_stretches"] for row in found) > 50
    lists = [[row["seed"] for row in found if row["id"] == id] for id in batch.column("id").to_pylist()]
    lists[5] = lists[5][::2]
    runs = pa.Table.from_batches(suffixes._runs(50, 3)([batch.append_column("listed", pa.array(lists, pa.list_(pa.int64())))])).to_pylist()
    held = [(id, start, suffix) for run in runs if run["rest"] is not None for id, start, (_, suffix) in zip(run["ids"], run["starts"], suffixes.front_decoded(run["shared"], run["lengths"], run["rest"]), strict=True)]
    assert all(texts[id - 10].encode()[start : start + len(suffix)] == suffix and len(suffix) >= 50 for id, start, suffix in held)
    n_stretches = {id: sum(row["n_stretches"] for row in found if row["id"] == id and row["seed"] in lists[id - 10]) for id in (10, 11, 12, 13, 14, 15)}
    assert {id: sum(own == id for own, _, _ in held) for id in n_stretches} == n_stretches


def test_suffix_runs_merge_in_order_and_know_their_prefixes():
    rng = random.Random(5)
    runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 40))) for _ in range(7)]
    merged = list(suffixes.merge_runs([suffixes.front_decoded(*suffixes.front_code(run)) for run in runs]))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    for (_, before, _), (shared, suffix, _) in zip(merged, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([before, suffix]))


def test_repeated_lines(documents):
    rows = repeated_lines.drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(corpus())
    assert (found[15].n_lines, found[15].n_dropped) == (3, 0)
    assert (found[18].n_lines, found[18].n_dropped, found[18].kept_text) == (2, 1, " ".join(prose(6, 20)))
    assert found[6].kept_text == "" and found[None].n_dropped == 0
    assert (found[21].n_lines, found[21].kept_text) == (1, "")
    # A line stays while fewer documents than asked for have it.
    assert {r.n_dropped for r in repeated_lines.drop_repeated_lines(documents, min_documents=9).collect()} == {0}


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(SPACES, (text or "").lower())
    return frozenset(tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size,similarity", [(5, (80, 100)), (2, (60, 100))])
def test_similar_groups(spark, size, similarity):
    rng, texts = random.Random(7), []
    for group in range(12):
        base = prose(100 + group, rng.choice([3, 9, 40, 200]))
        texts += [" ".join(w if rng.random() > rate else "new" for w in base) for rate in (0, 0, 0.01, 0.02, 0.05, 0.1)]
    texts += [None, "", "one two", "One two"]
    sets = [shingles(t, size) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and similarity[1] * len(x & y) >= similarity[0] * len(x | y):
                    least[a] = min(least[a], least[b])
    rows = jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "doc_id", "text", size, similarity).collect()
    assert {r.id: (r.n_shingles, r.component) for r in rows} == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_documents_without_an_id_are_in_no_group(spark):
    text = " ".join(prose(1, 30))
    frame = spark.createDataFrame([(1, text), (2, text), (None, text), (None, text), (None, None)], "doc_id bigint, text string")
    rows = sorted((r.id or 0, r.n_shingles, r.component) for r in jaccard.similar_groups(frame).collect())
    assert rows == [(0, 0, None), (0, 26, None), (0, 26, None), (1, 26, 1), (2, 26, 1)]
    assert jaccard.first_of_each_group(frame).count() == 4


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(50, 51), (60, 60)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {50: 50, 51: 50}


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 64))
    rows = [(i, (centres[i % 60] + rng.normal(size=64) * 0.06 * (i % 4)).tolist(), i % 2) for i in range(600)]
    rows += [(700 + i, rows[0][1], 0) for i in range(30)] + [(800, None, 1), (801, [0.0] * 64, 1), (802, [float("nan")] * 64, 1), (803, rows[0][1], None), (804, [None] * 64, 0), (805, [1.0], 0)]
    fit = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 800]
    links, pairs = dict.fromkeys((r[0] for r in rows), 0), 0
    for i, v, label in fit:
        links[i] = sum(j != i and label == other and v @ w >= 0.98 for j, w, other in fit)
        pairs += links[i]
    found = {r.id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links <= links[i] for i in links)
    assert sum(r.n_links for r in found.values()) >= 0.99 * pairs > 1000
    assert found[729].component == 0 and all(found[i].component == i for i in range(800, 806))


def test_only_vectors_with_company_are_sent_to_buckets(spark, monkeypatch):
    rng, tables, compared = np.random.default_rng(8), {}, []
    vectors = rng.normal(size=(3000, 64))
    vectors[1:40:2] = vectors[0:40:2] + 0.01  # twenty close pairs among strangers
    kept = embeddings.stored
    monkeypatch.setattr(embeddings, "stored", lambda frame, label: tables.setdefault(label, kept(frame, label)))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    found = embeddings.similar_vectors(frame).where("n_links > 0").collect()
    assert sorted((r.id, r.n_links, r.component) for r in found) == [(i, 1, i - i % 2) for i in range(40)]
    assert [label for label, table in tables.items() if "vector" in table.columns] == ["vector_classes"]
    assert tables["shared_buckets"].count() < 3 * len(vectors)


def test_close_vectors_share_one_of_few_buckets():
    rng = np.random.default_rng(9)
    a, b = np.linalg.qr(rng.normal(size=(5000, 64, 2)))[0].transpose(2, 0, 1)
    labels = np.zeros(len(a), int)
    for label_size in (1000, 60_000, 10_000_000):
        first, second = (embeddings.bucket_keys(v, labels, label_size) for v in (a, 0.98 * a + math.sqrt(1 - 0.98**2) * b))
        assert first.shape[1] <= 26
        assert (first[:, :, None] == second[:, None]).any((1, 2)).mean() >= 0.999


def test_contamination(spark, documents):
    item = " ".join(prose(2, 70)[5:25])
    benchmark = spark.createDataFrame([(1, item.upper().replace("É", "é")), (2, "one, TWO!"), (3, None), (4, "..."), (None, item)], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(documents, benchmark).withColumn("n_hit", decontamination.count_hit_words(F.col("hit_spans"))).collect()}
    assert {i: list(r.hit_items) for i, r in found.items() if r.hit_items} == {9: ["1"], 12: ["1"], 30: ["2"], 33: ["2"]}
    assert (found[9].n_hit, found[30].n_hit, found[21].n_words) == (20, 2, 0)
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == len(corpus()) - 4
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(corpus())


def test_languages_of_held_out_text(spark):
    letters = {"xa": "abcdefgh", "xb": "efghijkl"}
    rng = random.Random(9)
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(120)), lang) for i in range(80) for lang in letters]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    excerpts = language.fit_excerpts(frame.where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, "xa"), (101, "12 ?!", "xa"), (102, "", None), (103, "½ ² Ⅸ", "xa")], frame.schema)
    found = frame.where("doc_id >= 60").union(odd).withColumn("p", language.predict_language(excerpts, F.col("text"), spark)).collect()
    assert all(r.p.lang == (r.lang if r.doc_id < 100 else language.UNDETERMINED) and 0 <= r.p.score <= 1 for r in found)
    none = frame.limit(3).select(language.predict_language(language.fit_excerpts(frame.limit(0)), F.col("text"), spark).alias("p"))
    assert {r.p.lang for r in none.collect()} == {language.UNDETERMINED}


def posts(letters: dict[str, str], n: int, words: int) -> list[tuple[int, str, str]]:
    """Invented texts: each language has its own letters and 40 words."""
    rng, rows = random.Random(4), []
    for lang, own in letters.items():
        known = ["".join(rng.choices(own, k=rng.randint(2, 8))) for _ in range(40)]
        rows += [(len(rows) + i, " ".join(rng.choices(known, k=words)), lang) for i in range(n)]
    return rows


def test_languages_of_short_labelled_texts(spark):
    rows = posts({"xa": "abcdefgh", "xb": "efghijkl"}, 60, 12)
    # One language has long texts, one a single short text, one no letters.
    rows += [(1000 + i, text, "xc") for i, text, _ in posts({"xc": "mnopqrst"}, 60, 150)]
    rows += [(2000, "12, 34: " * 90 + "uvwxyz zyxwvu", "xd"), (2001, "12 ?!", "xe")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    excerpts = language.fit_excerpts(frame)
    assert set(excerpts) == {"xa", "xb", "xc", "xd"}
    found = frame.withColumn("p", language.predict_language(excerpts, F.col("text"), spark)).collect()
    assert all(r.p.lang == (r.lang if r.doc_id < 2001 else language.UNDETERMINED) for r in found)
    short = frame.where("doc_id < 1000")
    assert corpus_pipeline.known_language(spark, short, "").count() == short.count() == 120


def test_every_label_is_learned(spark, monkeypatch):
    # Each invented language has six letters of a script of its own or of one with thousands.
    letters = {f"x{k}": "".join(chr(0x4E00 + 6 * k + i) for i in range(6)) for k in range(230)} | {"xa": "abcdef", "xb": "бвгджз"}
    rows = posts(letters, 2, 30)
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    excerpts = language.fit_excerpts(frame)
    assert set(excerpts) == set(letters)
    monkeypatch.setattr(language, "KEPT_BYTES", 1 << 20)
    model = language.Languages(excerpts)
    assert [p["lang"] for p in model.predict(pa.array([text for _, text, _ in rows])).to_pylist()] == [lang for _, _, lang in rows]
    assert 0 < len(model.tables) < len(letters)


def test_a_language_without_labels_is_not_known(spark):
    rng, rows = random.Random(5), []
    # Invented languages with the same letters and other syllables.
    for lang in ("xa", "xb", "xc"):
        syllables = ["".join(rng.choices("aeioulnrst", k=3)) for _ in range(30)]
        for i in range(100):
            words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(6 if i % 2 else 150)]
            rows.append((len(rows), " ".join(words), lang if i < 60 and lang != "xc" else None))
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    found = {r.doc_id for r in kept.collect()}
    assert found >= set(range(200)) and not found & set(range(200, 300, 2))


def test_packing(spark, documents):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    long = documents.union(spark.createDataFrame([(900, " ".join(prose(8, 5000)), "", "")], DOCUMENTS))
    pieces = long.select("doc_id", F.explode(packing.tokenised_pieces(F.col("text"), spark, tokenizer)).alias("piece")).select("doc_id", "piece.*")
    rows = packing.pack(pieces).collect()
    encoder = tokens.encoder(tokens.read_definition(tokenizer))
    whole = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == 900), key=lambda r: r.start))
    assert whole == encoder.encode(" ".join(prose(8, 5000))) + b"\1\0\0\0"
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= packing.WINDOW and sum(filled.values()) >= 0.85 * packing.WINDOW * len(filled)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 512, 900)
    windows = packing.pack_group(sizes, 2048)
    assert np.bincount(windows, sizes).max() <= 2048 and windows.max() + 1 <= 1.03 * sizes.sum() / 2048 + 1


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_bit_packing(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1003)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == (1003 * width + 7) // 8
    assert (token_files.unpack_bits(packed, width, 0, 1003) == ids).all() and (token_files.unpack_bits(packed, width, 17, 900) == ids[17:917]).all()


def test_token_files(spark, documents, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = documents.where("doc_id is not null")
    rows = token_files.read(spark, token_files.write(whole, str(tmp_path / "ids"), tokenizer)).collect()
    encoder, start = tokens.encoder(tokens.read_definition(tokenizer)), 0
    texts = sorted(((i, t) for i, t in corpus() if i is not None), key=lambda r: r[0])
    for (i, text), row in zip(texts, sorted(rows, key=lambda r: r.start), strict=True):
        ids = encoder.encode(text) + b"\1\0\0\0"
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_agree_with_the_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, rng = Tokenizer.from_file(path), random.Random(2)
    plain.encode_special_tokens = True
    pool = "abcdeABC  \n\t'.,!é́ñß日本١½²Ⅷ_#$%\x1c\x00  stredvm"
    texts = ["".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(3000)] + ["<|endoftext|> a", "it's. DON'T!", "", "\x01", "word\x01 word"]
    texts += ["".join(chr(rng.choice([rng.randint(32, 0x24F), rng.randint(0x250, 0xD7FF), rng.randint(0x10000, 0x1FFFF)])) for _ in range(20)) for _ in range(3000)]
    encoder = tokens.encoder(tokens.read_definition(path))
    for text in texts:
        assert np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes() == encoder.encode(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("string", ["<|endoftext|>", "<|startoftext|>"])
def test_strings_of_special_tokens_are_ordinary_text(name, string):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    special = {i for i, token in plain.get_added_tokens_decoder().items() if token.special}
    plain.encode_special_tokens = True
    # Made up for the test: a text that holds a token's string.
    text = f"one {string} two{string}"
    ids = np.frombuffer(tokens.encoder(tokens.read_definition(path)).encode(text), "<u4").tolist()
    assert ids == plain.encode(text, add_special_tokens=False).ids and special and not special & set(ids)


def test_urls(spark):
    rules = [("org/", "allow"), ("site.org/en/", "block"), ("www.site.org/en/", "allow")]
    cases = {
        "https://a.site.org/en/1?x#y": ("site.org/en/", "block"),
        "http://WWW.Site.org/en/": ("www.site.org/en/", "allow"),
        "http://site.org/enter": ("org/", "allow"),
        "http://casino.net": (None, "block"),
        "http://casinos.net/cheap/x": (None, "allow"),
        "http://cheap.net/pills?free": (None, "block"),
        "http://cheap.net/cheap": (None, "allow"),
        "casino.net/": (None, "allow"),
        None: (None, "allow"),
    }
    frame = spark.createDataFrame([(u,) for u in cases], "url string").select("url", urls.judge_urls(F.col("url"), rules).alias("v"))
    assert {r.url: (r.v.rule, r.v.verdict) for r in frame.collect()} == cases


def test_url_terms_from_a_table(spark):
    # Made-up vocabulary with repeats, a strict row beside a weighted one, and rows without a term.
    rows = [("Lottery", 1.0), ("lottery", 1.5), ("prize", 0.5), ("banned", None), ("banned", 0.1), ("", 9.0), (None, 9.0)]
    table = spark.createDataFrame(rows, "term string, weight double")
    vocabulary = urls.weighted_terms(table)
    assert vocabulary == {"strict": ["banned"], "soft": {"lottery": 1.5, "prize": 0.5}}
    cases = {"http://a.net/BANNED": "block", "http://lottery.net/prize": "block", "http://lottery.net/": "allow", "http://casino.net": "allow"}
    frame = spark.createDataFrame([(u,) for u in cases], "url string").select("url", urls.judge_urls(F.col("url"), **vocabulary).verdict.alias("v"))
    assert {r.url: r.v for r in frame.collect()} == cases
    with pytest.raises(ValueError, match="more than 2"):
        urls.weighted_terms(table, max_terms=2)


def test_windows_of_overlapping_suffixes_are_found_once_each():
    rng = np.random.default_rng(1)
    base, made = rng.integers(97, 100, 400, dtype=np.uint8), set()
    while len(made) < 200:
        first, length = int(rng.integers(0, 300)), int(rng.integers(50, 90))
        changed = base[first : first + length].copy()
        changed[int(rng.integers(0, length))] = ord("x")
        made.add(changed.tobytes())
    texts = sorted(made)
    holders, offsets = rng.integers(0, 50, len(texts)), np.cumsum([0, *map(len, texts)])
    runs = suffixes._later_windows(np.frombuffer(b"".join(texts), np.uint8), offsets, np.arange(len(texts)), holders, 50)
    found = [(i, at) for i, first, last in runs for at in range(first, last + 1)]
    windows = [(i, at, text[at : at + 50]) for i, text in enumerate(texts) for at in range(len(text) - 49)]
    least = {}
    for i, _, window in windows:
        least[window] = min(least.get(window, 50), holders[i])
    assert found == [(i, at) for i, at, window in windows if least[window] < holders[i]]
