"""The text operators on small made-up rows: nulls, empty texts, ties, repeated rows, clashing columns."""

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ordermesh.llm import (batches, byte_bpe, chat, decontamination, jobs, licenses, near_duplicates, passages, personal_data,
                           quality, token_files, warc)
from ordermesh.llm.words import words_of
from ordermesh.sources.storage import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, n_words int"
WORDS = random.Random(5).sample([a + b + c for a in "bdfgklmn" for b in ("an", "or", "ei", "us") for c in ("ta", "lo", "mi", "re", "sk")], 150)


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the columns row and n_words clash with names that operators use."""
    long = prose(1, 400)
    texts = {1: long, 2: long, 3: long.replace(".", " !", 1), 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "One  two",
             9: prose(2, 120) + "\n" + prose(3, 80), 10: prose(4, 90) + "\n" + prose(3, 80), 11: prose(6, 30_000)}
    rows = [(i, t, "en" if i % 2 else None, "a", None, "x", 3) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, prose(7, 60), None, None, 1, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes_exactly():
    source = jobs.vocabulary("byte_bpe_50k.json")
    pick, parts = random.Random(1), ["a", "é", "日本", "  ", " ", "\n", "\xa0", "　", "'s", "12", "!!", "😀", "\x00", " the"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(2000)] + [None, ""]
    encoder, whole, decoder = byte_bpe.WordEncoder(source, memo_words=50), byte_bpe.load_tokenizer(source), byte_bpe.ByteDecoder(source)
    for at in range(0, len(texts), 300):
        some = texts[at:at + 300]
        ids, counts = encoder.encode(some)
        for text, found in zip(some, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
            assert found.tolist() == whole.encode(text or "", add_special_tokens=False).ids
            assert decoder.decode(found) == (text or "").encode()
            assert "".join(byte_bpe.text_chunks(decoder, found.tolist())) == (text or "")
            if text:
                offsets = byte_bpe.character_offsets(decoder, text, found)
                assert offsets[0][0] == 0 and offsets[-1][1] == len(text)


def test_rank_vocabulary_equals_tiktoken():
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [prose(i, 50) + "=" * i + " " * i + "é" * i for i in range(200)]
    ids, counts = byte_bpe.WordEncoder(byte_bpe.library_json(path)).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [other.encode_ordinary(t) for t in texts]


def test_token_files_give_any_token_and_all_documents(spark, docs, empty):
    ids = np.array([0, 255, 256, 70_000, 5, 2**24, 2**32 - 1] * 200, np.uint32)
    file = token_files.TokenFile(token_files.pack([3, None, 9], np.array([1000, 0, 400]), ids))
    assert file.doc_ids == [3, None, 9] and file.all_tokens().tolist() == ids.tolist() == [file.token(i) for i in range(len(ids))]
    source, path = jobs.vocabulary("byte_bpe_50k.json"), scratch_path(spark, "test")
    token_files.write_token_files(docs, source, path, end_id=0, file_tokens=2000)
    rows = token_files.read_token_files(spark, path).join(token_files.file_starts(spark, path), ["shard", "file"]).collect()
    rows.sort(key=lambda r: r.start + r.first)
    want = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    assert [(r.doc_id is not None, r.doc_id or 0) for r in rows] == [w[:2] for w in want]
    assert [r.start + r.first for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    tokenizer = byte_bpe.load_tokenizer(source)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 0] for _, _, t in want]
    path = scratch_path(spark, "test")
    token_files.write_token_files(empty, source, path, end_id=0)
    assert token_files.read_token_files(spark, path).count() == 0


def test_quality_counts_and_verdicts(spark, docs, empty):
    counts = quality.count_words(["a b c x a b c\nq\n\nq", None, "é <b>", "A a a a a"]).tolist()
    assert counts == [[9, 9, 0, 1, 6, 0], [0] * 6, [2, 4, 2, 0, 0, 0], [5, 5, 0, 0, 4, 1]]
    # Made up: two hundred ordinary texts of one source, and one full of symbols.
    rows = [(i, prose(i, 100), "en", "a", 0, "", 0) for i in range(300)] + [(999, prose(999, 100).replace(" ", " | "), "en", "a", 0, "", 0)]
    found = {r.row.doc_id: r.kept for r in quality.quality_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, kept in found.items() if not kept] == [999]
    odd = quality.quality_outliers(docs).collect()
    assert len(odd) == docs.count() and all(r.base_failed for r in odd if r.row.doc_id in (4, 5, 6, 7, 8))
    assert quality.quality_outliers(empty).count() == 0


def test_copies_of_junk_do_not_pass_as_usual(spark):
    # Made up: a third of the source's rows are one text full of symbols.
    junk = prose(999, 100).replace(" ", "| ")
    rows = [(i, junk if i % 3 == 0 else prose(i, 100), "en", "a", 0, "", 0) for i in range(600)]
    found = quality.quality_outliers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r.base_failed for r in found) and all(r.kept == (r.row.doc_id % 3 > 0) for r in found)


def test_leaks_are_found_whole_and_wand_equals_brute_force(spark, docs, empty):
    items = spark.createDataFrame([(1, prose(3, 60), None), (2, prose(50, 40), "left bank"), (3, None, None), (None, "x", "y")],
                                  "item_id long, question string, answer string")
    found = {(r.row.doc_id, x.item_id) for r in decontamination.find_leaks(docs, items).collect() for x in r.leaks}
    assert found == {(9, 1), (10, 1)}
    assert decontamination.find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontamination.find_leaks(empty, items).count() == 0
    index = decontamination.ItemIndex([decontamination.Item(i, prose(i, 20).encode().split(), []) for i in range(300)],
                                      {w.encode() + end: 20 for w in WORDS for end in (b"", b".")}, 300, 20.0, threshold=0.3)
    for seed in range(100):
        terms = set(random.Random(seed).sample(range(len(index.terms)), 60))
        scores = dict.fromkeys(range(300), 0.0)
        for t in terms:
            for i, w in zip(index.postings[t].items, index.postings[t].weights, strict=True):
                scores[i] += w
        assert {i for i, _ in index.search(terms)} == {i for i, s in scores.items() if s >= 0.3 - 1e-9}


def test_near_duplicates_and_passages(spark, docs, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items() if i and r.component_id != i} == {2: 1, 3: 1, 8: 7}
    assert found[4].n_shingles == 0 and found[7].n_shingles == 1 and found[None].kept
    left = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(i or 0 for i in left) == [0, 1, 4, 5, 6, 7, 9, 10, 11]
    repeats = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in repeats} == {1, 2, 3, 9, 10}
    shared = next(r for r in repeats if r.doc_id == 10)
    assert (shared.other_id, shared.first_word, shared.end_word, shared.other_first_word) == (9, 90, 170, 120)
    assert near_duplicates.near_duplicates(empty).count() == passages.repeated_passages(empty).count() == 0


def test_texts_are_read_from_whole_rows():
    rows = pa.array([{"doc_id": i, "text": t} for i, t in enumerate(["zero", "one", None, "three"])])
    found = list(batches.text_slices([pa.RecordBatch.from_arrays([rows], ["row"]).slice(1)], limit=5, row="row"))
    assert [t for _, texts in found for t in texts] == ["one", None, "three"]
    assert [r["doc_id"] for part, _ in found for r in part.column(0).to_pylist()] == [1, 2, 3]


def test_two_passages_of_the_same_documents_are_both_found(spark):
    rows = [(i, " ".join((prose(20, 60), prose(30 + i, 25), prose(21, 60)))) for i in (1, 2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == {(i, a, a + 60) for i in (1, 2) for a in (0, 85)}


def test_separately_edited_copies_are_joined_through_their_text(spark):
    # Made up: one text, and copies with ten words changed in each, which are like the text but not like each other.
    pick, words = random.Random(8), [f"w{i}" for i in range(500)]
    rows = [(500, " ".join(words))]
    for i in [*range(500), *range(501, 1001)]:
        copy = list(words)
        for k, at in enumerate(pick.sample(range(500), 10)):
            copy[at] = f"x{i}y{k}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 1001 and {r.component_id for r in found} == {0}


def test_pairs_within_a_crowd_of_one_template_are_joined(spark):
    # Made up: texts of one template that are about 70 % alike, in pairs that share three changes more and are 77 % alike.
    pick, words, rows = random.Random(9), [f"w{i}" for i in range(204)], []
    for pair in range(500):
        places = pick.sample(range(0, 200, 5), 10)
        for i in (0, 1):
            copy = list(words)
            for k, at in enumerate(places):
                copy[at + 2] = f"x{pair}y{k}" if k < 5 else f"x{pair}y{k}z{i}"
            rows.append((2 * pair + i, " ".join(copy)))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(200)} for _, t in rows]
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    assert all(alike(i, i + 1) for i in range(0, 1000, 2)) and not any(alike(i, j) for i in range(0, 40, 2) for j in range(i + 2, 1000))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[i] == found[i + 1] for i in range(0, 1000, 2)) >= 490 and all(found[i] in (i, i - 1) for i in found)


@pytest.fixture()
def many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_passage_of_very_many_documents_is_found_in_all(spark, many_partitions):
    # Made up: one passage in 2,000 documents; the first has only two thirds of it.
    shared = prose(70, 60)
    rows = [(i, f"{prose(1000 + i, 20)} {shared if i else ' '.join(shared.split()[:40])} {prose(5000 + i, 20)}") for i in range(2000)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.end_word - r.first_word >= 58} >= set(range(1, 2000))


def test_licenses_match_only_mandatory_wording(docs, empty):
    template = licenses.Template("<<optional>>kindly<<end>> use this <<replace:2>> freely")
    words = b"kindly use this new tool freely use this freely use this not so very freely".split()
    assert template.matches(words) == [(0, 6), (6, 9)]
    assert licenses.scan_licenses(docs).where("size(phrases) + size(templates) > 0").count() == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_chats_read_back_and_escape_control_strings(spark):
    texts = ["", "\\", "</turn>", "\\</turn>\\\\", "a<turn>b</role>\\\\<turn>", "<", "plain"]
    turns = [("user" if i % 2 else "assistant", t) for i, t in enumerate(texts)]
    assert chat.parse(chat.render(turns)) == turns and all(chat.unescape(chat.escape(t)) == t for t in texts)
    # Made-up conversation rows, one without id, role and text, and two of one turn.
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(None, None, None, None), (2, 0, "user", "b"), (2, 0, "user", "a")]
    found = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    learned = "".join(t for r, t in turns if r == "assistant")
    assert found[1].loss_chars == len(learned) and found[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"user\na\nuser\nb\n").hexdigest() and found[None].n_turns == 1


def test_archives_read_back_and_reject_damage(spark):
    page = "<p>" + "x" * 100
    rows = [(3, "u", page), (2, None, page), (9, "u", "short"), (8, "u", "short"), (7, "u", None), (None, "u", page)]
    path = scratch_path(spark, "test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {3: 2, 2: None, 9: None, 8: None, 7: None, None: None}
    assert found[3].payload is None and found[2].payload == page.encode() and found[3].payload_bytes == len(page)
    record = warc.record(1, "u", b"body", hashlib.sha256(b"body").hexdigest(), None, "2026-01-02T03:04:05Z")
    data = warc.archive([record] * 3)
    assert [warc.parse(x)["payload"] for x in warc.frames(data)] == [b"body"] * 3
    with pytest.raises(ValueError):
        list(warc.frames(data[:-3]))
    with pytest.raises(ValueError):
        warc.parse(record.replace(b"body", b"bod"))
    with pytest.raises(ValueError):
        warc.parse(record.replace(b"WARC-Date", b"WARC-Data"))


def test_reading_time_grows_with_the_archive():
    # Made up: random bytes, which can't be packed.
    pick = random.Random(2)
    records = [pick.randbytes(2000) for _ in range(20_000)]
    data = warc.archive(records)
    start = time.process_time()
    assert sum(map(len, warc.frames(data))) == 40_000_000
    assert time.process_time() - start < 20


def test_personal_data_is_consistent_over_a_document(spark, docs, empty):
    # Made-up personal data.
    text = "Call +1 (425) 555-9684, mail a.b@example.com. Later: (425) 555-9684. In 2024, 120 came from 10.0.0.300."
    weights = personal_data.fit_weights(empty)
    patterns, added = personal_data.find_spans(text, weights)
    assert [(k, text[a:b]) for k, a, b in patterns] == [("email", "a.b@example.com"), ("phone", "+1 (425) 555-9684")]
    assert [(k, text[a:b]) for k, a, b in added] == [("phone", "(425) 555-9684")]
    assert personal_data.redact(text, patterns + added).startswith("Call <phone>, mail <email>. Later: <phone>. In 2024")
    assert personal_data.personal_data(docs).where("redacted is not null").count() == 0


def test_secrets_of_letters_and_their_repeats_are_found():
    # Made-up secrets, and prose that only looks alike.
    weights = np.array(list(personal_data.EVIDENCE.values()), float)
    found = lambda text: [(k, text[a:b]) for k, a, b in personal_data.find_spans(text, weights)[1]]
    word = "correcthorsebatterystaple"
    assert found(f"password: {word}, and later {word} again") == [("secret", word)] * 2
    assert found("api_key=AbCdEfGhIj; done") == [("secret", "AbCdEfGhIj")]
    assert found("The key: understanding comes first. The secret: patience. Understanding is all.") == []


def test_a_long_text_full_of_addresses_takes_seconds():
    # Made-up addresses.
    text = " ".join(f"10.{i % 250}.{i // 250 % 250}.7 a{i}@example.com" for i in range(100_000))
    start = time.process_time()
    patterns, added = personal_data.find_spans(text, np.array(list(personal_data.EVIDENCE.values()), float))
    assert len(patterns) == 200_000 and not added and time.process_time() - start < 60


def test_licence_texts_match_to_their_end():
    plain = {name: licenses._MARKUP.sub(lambda m: "some" if m[1].startswith("replace") else "", licenses.TEMPLATES[name]) for name in ("mit", "bsd", "isc")}
    for name, text in plain.items():
        words = words_of("Copyright (c) 2020 Somebody. " + text)
        assert licenses.Template(licenses.TEMPLATES[name]).matches(words) == [(4, len(words))]
        changed = text.replace("WITHOUT WARRANTY", "WITH FULL WARRANTY").replace("LIABLE", "VERY LIABLE")
        assert licenses.Template(licenses.TEMPLATES[name]).matches(words_of(changed)) == []


def test_licence_phrases_are_counted(spark):
    rows = [(1, "Under the MIT-License, or the mit license. GNU General Public License!"), (2, "mitlicense"), (3, None)]
    found = {r.doc_id: [tuple(p) for p in r.phrases] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("mit", 2, 4), ("mit", 6, 8), ("gpl", 9, 12)], 2: [], 3: []}


def test_pipeline_stages_keep_columns_and_work_on_odd_rows(spark, docs, empty, data_dir):
    for start in (docs, empty):
        rows = start
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, rows, os.path.join(data_dir, "sf0.001"))
            if name != "tokens":
                assert after.columns == docs.columns
                rows = spark.createDataFrame(after.collect(), after.schema)
        assert after.count() == rows.count()
