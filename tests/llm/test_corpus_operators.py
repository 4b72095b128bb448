"""The corpus operators against brute force, exact round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from erpflow.llm import bpe, fingerprints, jaccard_join, line_dedup, mixing, quality, records, stream_dedup, substring_dedup, toxicity
from erpflow.llm.graph import components

# Made-up columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, source string, n_chars long, part string, size string, name string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(40)) for _ in range(n))


def invented_rows() -> list[tuple]:
    base = words(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    passage = words(2, 30)
    lines = "\n".join(words(k, 6) for k in range(50, 55))
    texts = [base, base, near, base.upper(), None, "", "   ", "one", "one", f"{words(3, 25)} {passage} {words(4, 25)}", f"{words(5, 25)}\t{passage}",
             f"{words(6, 8)}\n{lines}", f"{lines}\n{words(7, 8)}\n", words(8, 30_000), "aa " * 50, "é　ß <|endoftext|> 中文's", lines, "x\x1cy \x85 z"]
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, None if t is None else len(t), "p", "s", "n") for k, t in enumerate(texts)]
    return [*rows, rows[9], (3, "other text under a used id", "s1", None, None, None, None), (None, "no id at all here", "s0", 1, "", "", ""), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return invented_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def key(row: tuple) -> tuple:
    return (-(1 << 63) if row[0] is None else row[0], -1 if row[1] is None else zlib.crc32(row[1].encode()))


def test_bpe_equals_the_library_and_decodes_back(docs, rows, empty):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = sorted((r.decoded, np.frombuffer(r.ids, "<u4").tolist()) for r in bpe.encode_and_decode(docs, path).collect())
    assert got == sorted((r[1] or "", library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)
    coder = bpe.load(path)
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice([" ", "\n", "a", "A", "'s", "é", "1", "²", "中", "\x1c", "\xa0", "the", "aaaa", "..", "ing"]) for _ in range(rng.randrange(12)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.encode_and_decode(empty, path).count() == 0


def test_records_read_back_in_order_and_notice_damage(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path, folder = vocabulary("word_bpe_49k.json"), f"file://{tmp_path}/records"
    library = Tokenizer.from_file(path)
    index = records.write_records(docs, path, folder, end_id=2).cache()
    got = sorted(records.read_records(index, folder).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    want = [library.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in ordered]
    assert [r.doc_id for r in got] == [r[0] for r in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.start for r in got] == [sum(map(len, want[:k])) for k in range(len(want))]
    assert records.write_records(empty, path, f"{folder}-empty", end_id=2).count() == 0

    file = next((tmp_path / "records").iterdir())
    damaged = bytearray(file.read_bytes())
    damaged[12] ^= 1
    file.write_bytes(damaged)
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index, folder).collect()


def test_special_tokens_count_in_their_own_case_only():
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library, ids = Tokenizer.from_file(path), records.WordIds(path)
    # Made-up texts with the names of special tokens in several cases.
    made = ["The end <|ENDOFTEXT|> of It.", "x<|EndOfText|>Y <|endoftext|> Z", "<|STARTOFTEXT|>", "<|startoftext|>One, Two", "The end of It."]
    assert [np.frombuffer(c, ids.dtype).tolist() for c in ids.encode(made, 2)] == [library.encode(t, add_special_tokens=False).ids + [2] for t in made]


def test_masked_checksum_follows_its_definition():
    def plain(data: bytes) -> int:
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (records.CASTAGNOLI if crc & 1 else 0)
        crc ^= 0xFFFFFFFF
        return ((crc >> 15 | crc << 17) + records.MASK_DELTA) & 0xFFFFFFFF

    payloads = [bytes(range(n % 251)) * 2 for n in (0, 1, 2, 3, 63, 64, 126, 127, 128, 250)]
    assert records.masked_checksums(payloads).tolist() == [plain(p) for p in payloads]


def test_passages_that_start_earlier_are_removed(docs, rows, empty):
    first: dict = {}
    for row in sorted(rows, key=key):
        tokens = (row[1] or "").encode().split()
        for at in range(len(tokens) - 19):
            first.setdefault(tuple(tokens[at:at + 20]), (*key(row), at))
    want = []
    for row in rows:
        tokens = (row[1] or "").encode().split()
        gone = {at + k for at in range(len(tokens) - 19) if first[tuple(tokens[at:at + 20])] < (*key(row), at) for k in range(20)}
        want.append((str(row[0]), len(tokens), len(gone), b" ".join(t for k, t in enumerate(tokens) if k not in gone).decode()))
    assert sorted((str(r[0]), *r[1:]) for r in substring_dedup.drop_repeated_passages(docs).collect()) == sorted(want)
    assert substring_dedup.drop_repeated_passages(empty).count() == 0


def test_similar_documents_equal_all_pairs(docs, rows, empty):
    sets = []
    for row in rows:
        tokens = [t.lower() for t in (row[1] or "").encode().split()]
        sets.append({tuple(tokens[k:k + 5]) for k in range(max(1, len(tokens) - 4))} if tokens else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(map(str, ((r[0], len(s), smallest[g] if s else r[0]) for r, s, g in zip(rows, sets, group))))
    assert sorted(str(tuple(r)) for r in jaccard_join.similar_documents(docs).collect()) == want
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)
    assert jaccard_join.keep_one_of_each(empty).count() == 0


def test_pivots_split_regions_without_losing_links():
    rng = np.random.default_rng(3)
    centres = [np.unique(rng.integers(0, 1 << 40, 100)) for _ in range(60)]
    shared = np.unique(rng.integers(0, 1 << 40, 60))
    sets = []
    for centre in centres:
        for _ in range(4):
            keep = centre[rng.random(len(centre)) > rng.choice([0.02, 0.1])]
            sets.append(np.union1d(keep, shared[rng.random(len(shared)) > 0.3]).astype(np.uint64))
    roots = jaccard_join.Region(sets).join()
    plain = np.arange(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                plain[plain == plain[b]] = plain[a]
    assert len(set(zip(roots, plain))) == len(set(roots)) == len(set(plain))


def test_short_documents_with_common_sentences_are_told_apart_quickly():
    rng = np.random.default_rng(4)
    # Made-up sentences; each document consists of three, so nearly all are connected by shared ones.
    sentences = np.sort(rng.integers(0, 1 << 60, (800, 14)), axis=1)
    sets = [np.unique(sentences[rng.choice(800, 3, replace=False)]).astype(np.uint64) for _ in range(6000)]
    # Every tenth has a copy that lacks a tenth or a quarter of its shingles: one is similar, the other not.
    sets += [s[k % 2 * 6 + 4:] for k, s in enumerate(sets[::10])]
    region, compared = jaccard_join.Region(sets), []
    measure = region.measure
    region.measure = lambda pivot, rows: compared.append(len(rows)) or measure(pivot, rows)
    roots = region.join()
    assert sum(compared) < 40 * len(sets)
    for k in range(600):
        assert (roots[6000 + k] == roots[10 * k]) == (k % 2 == 0)
    for a in range(0, len(sets), 97):
        common = np.array([len(np.intersect1d(sets[a], s, assume_unique=True)) for s in sets])
        similar = 100 * common >= 80 * (np.array([len(s) for s in sets]) + len(sets[a]) - common)
        assert (roots[similar] == roots[a]).all()


def test_groups_of_several_blocks_keep_one_of_each(spark, monkeypatch):
    # Made-up near copies: every text differs from its neighbours by one word at the end.
    near = [(k, words(300, 60) + f" end{k}") for k in range(40)]
    docs = spark.createDataFrame([*near, (90, words(301, 60))], "doc_id long, text string")
    members, dealt = jaccard_join.in_blocks, []
    monkeypatch.setattr(jaccard_join, "in_blocks", lambda m: dealt.append(members(m)) or dealt[-1])
    for size, copies in ((40 * 57, 1), (20 * 57, 1), (10 * 57, 3)):
        monkeypatch.setattr(jaccard_join, "BLOCK", size)
        assert sorted(r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()) == [0, 90]
        assert dealt[-1].count() == 40 * copies


def test_similar_documents_without_ids_meet_only_their_own_texts(spark):
    made = [words(200 + k // 2, 60) + " end" * (k % 2) for k in range(40)]
    unnamed = spark.createDataFrame([(None, t) for t in made], "doc_id long, text string")
    groups = jaccard_join.shingle_sets(unnamed).select("row_id", "variant", "set_id", F.lit(0).alias("part"))
    assert sorted(r.text for r in jaccard_join.member_texts(groups, unnamed).collect()) == sorted(made)
    assert jaccard_join.keep_one_of_each(unnamed).count() == 20


def test_components_of_a_chain_and_a_star(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert len({found[k] for k in range(21)}) == 1 and len({found[k] for k in range(100, 130)}) == 1
    assert len(set(found.values())) == 2


def test_runs_of_lines_that_occurred_earlier_are_cut(docs, rows, empty):
    first: dict = {}
    for row in sorted((r for r in rows if r[1] is not None), key=key):
        lines = row[1].split("\n")
        for at in range(len(lines)):
            for run in (lines[at:at + 1], lines[at:at + 2]):
                first.setdefault(tuple(run), (*key(row), at))
    want = []
    for row in rows:
        lines = row[1].split("\n") if row[1] is not None else []
        gone = {at + k for at in range(len(lines) - 1) if first[tuple(lines[at:at + 2])] < (*key(row), at) for k in (0, 1)}
        gone |= {at for at, line in enumerate(lines) if (len(line.split()) >= 20 or len(line.strip(" ")) >= 120) and first[line,] < (*key(row), at)}
        want.append(str((row[0], None if row[1] is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(lines), len(gone))))
    cut = line_dedup.drop_repeated_runs(docs)
    assert cut.columns == [*docs.columns, "n_lines", "n_removed"]
    assert sorted(str(tuple(r)) for r in cut.select("doc_id", "text", "n_lines", "n_removed").collect()) == sorted(want)
    assert line_dedup.drop_repeated_runs(empty).count() == 0


def test_a_long_line_is_cut_alone_and_a_short_one_only_with_a_neighbour(spark):
    long, short, unspaced = words(90, 20), words(91, 19), "字" * 120
    texts = [f"a\n{long}\n\n{short}\nb\n{unspaced}\nc", f"d\n{long}\ne\n\nf\n{short}\ng\n{unspaced}", f"{short}\nb\nh\n  {long}"]
    cut = line_dedup.drop_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in cut.collect()} == {
        0: (texts[0], 0), 1: (f"d\ne\n\nf\n{short}\ng", 2), 2: (f"h\n  {long}", 2)}


@pytest.mark.parametrize("digest", [stream_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies_even_if_digests_clash(spark, docs, rows, empty, tmp_path, digest):
    docs.write.parquet(f"{tmp_path}/docs")
    got = stream_dedup.deduplicate(spark, f"{tmp_path}/docs", digest=digest).collect()
    same = {t: [r[0] for r in rows if (r[1] or "") == t] for t in {r[1] or "" for r in rows}}
    want = [str((r[0], max((i for i in same[r[1] or ""] if i is not None), default=None), len(same[r[1] or ""]))) for r in rows]
    assert sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in got) == sorted(want)
    assert sorted(r.text for r in got if r.kept) == sorted(same)
    empty.write.parquet(f"{tmp_path}/none")
    assert stream_dedup.deduplicate(spark, f"{tmp_path}/none", digest=digest).count() == 0


def test_stream_takes_up_new_files_only(spark, docs, tmp_path):
    docs.where("doc_id < 5").write.parquet(f"{tmp_path}/docs")
    state = f"file://{tmp_path}/state"
    stream_dedup.deduplicate(spark, f"{tmp_path}/docs", state)
    docs.where("doc_id >= 5").write.mode("append").parquet(f"{tmp_path}/docs")
    again = stream_dedup.deduplicate(spark, f"{tmp_path}/docs", state)
    assert {r.group_size for r in again.where("text = 'one'").collect()} == {2}
    assert again.count() == docs.where("doc_id IS NOT NULL").count()


def test_mix_meets_its_targets(docs, rows, empty):
    mix = mixing.schedule(docs, block=64)
    sizes: dict = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + len((r[1] or "").encode().split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    goals = dict(zip(order, mixing.targets([sizes[s] for s in order], [1 + k % 3 for k in range(len(order))])))
    taken = {r.source: r.words for r in mix.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    assert all(abs(taken[s] - goals[s]) < 1 and goals[s] <= 3 * sizes[s] + 1e-9 for s in order)
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.schedule(docs, block=64).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.schedule(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_mix_reports_every_row_even_if_repeated(spark, docs, rows, tmp_path):
    repeated = [(4, None), (4, None), (5, ""), (5, ""), (None, None), (None, None), (None, " "), (9, "one two"), (9, "one two")]
    more = spark.createDataFrame([(k, t, "s1", None, None, None, None) for k, t in repeated], docs.schema)
    docs.unionByName(more).write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.run_source_mix(spark, str(tmp_path)).collect()
    want = [(r[0], len((r[1] or "").encode().split())) for r in [*rows, *repeated]]
    assert sorted(str((r.doc_id, r["size"])) for r in got) == sorted(map(str, want))


def test_excess_over_the_limit_is_shared_again():
    assert mixing.targets([10, 100, 100], [10, 1, 1]) == [30.0, 90.0, 90.0]
    assert mixing.targets([], []) == [] and mixing.targets([0, 0], [1, 2]) == [0.0, 0.0]


def test_fingerprints_of_edited_texts(docs, rows, empty):
    got = fingerprints.compare_edited(docs).collect()
    ring = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, (r[1] or "").encode()))
    texts = [r[1] or "" for r in ring]
    want = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, texts[1:] + texts[:1])]
    assert sorted((str(r.doc_id), r.n_chars, r.edited) for r in got) == sorted((str(r[0]), len(t), e) for r, t, e in zip(ring, texts, want))
    assert fingerprints.compare_edited(empty).count() == 0
    long, part = words(9, 5000), words(9, 5000)[:4000]
    whole, piece = map(fingerprints.sketch, (long, part))
    assert fingerprints.containment(piece, whole) > 0.99
    assert abs(fingerprints.containment(whole, piece) - len(part) / len(long)) < 0.05
    assert set(fingerprints.merge(whole, piece)) == set(whole)
    assert fingerprints.likeness(fingerprints.sketch(""), fingerprints.sketch("")) == 1.0


def test_quality_model_tells_shouting_from_prose(spark, docs, empty):
    made = [(k, words(k, 60).upper() + "!!" if k % 3 == 0 else words(k, 60) + ".", float(k % 3 > 0)) for k in range(300)]
    table = spark.createDataFrame(made, "doc_id long, text string, label double")
    model = quality.train(table.drop("label"), table.where("doc_id < 200").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality.score(table.drop("label"), model).collect()}
    assert all((scores[k] >= 0.5) == (label > 0) for k, _, label in made[200:])
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())
    untaught = quality.train(empty, empty.selectExpr("doc_id", "1 AS label"))
    assert {r.score for r in quality.score(docs, untaught).collect()} == {0.5}


def test_machine_sums_all_pairs():
    rng = np.random.default_rng(1)
    x, v = rng.random((3, 6)), rng.random((6, 2))
    model = quality.FactorisationMachine(0.5, rng.random(6), v, None, None)
    pairs = [0.5 + row @ model.weights + sum(row[i] * row[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for row in x]
    assert np.allclose(model.logits(x), pairs)


def test_lexicon_sees_through_disguise_and_knows_exceptions(spark, docs, empty):
    # "grumblefluff" is an insult invented for this test.
    made = [(k, f"{words(k, 30)} grumblefluff {words(k + 1000, 8)} grumbleflufft" if k % 4 == 0 else words(k, 40), float(k % 4 == 0)) for k in range(240)]
    table = spark.createDataFrame(made, "doc_id long, text string, label double")
    lexicon = toxicity.learn(table.drop("label"), table.select("doc_id", "label"), phrases=["grumblefluff pie"])
    tests = ["a Grumb1eFluff here", "a grumblefluｆf here", "a grumbl\u0435fluff here", "quite clean words", "one grumblefluff pie please", ""]
    scores = lexicon.scores(lexicon.densities(tests))
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.3).all()
    assert toxicity.drop_toxic(docs, lexicon).count() == docs.count()
    nothing = toxicity.learn(empty, empty.selectExpr("doc_id", "1 AS label"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}
