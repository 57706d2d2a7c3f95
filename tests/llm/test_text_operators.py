"""Each text operator against a plain version of its rule, on small rows made up for the test."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from filmlake.llm import (
    contamination,
    near_duplicates,
    packing,
    privacy,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    token_files,
    toxicity,
)
from filmlake.llm.near_duplicates import Similarity
from filmlake.llm.token_ids import Encoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, failures string, spans string, label string"


def prose(random_, n):
    return " ".join("".join(random_.choice("abcdefgh") for _ in range(random_.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Texts with copies, near copies, shared passages, repeats, odd spacing, nulls and an empty one."""
    r = random.Random(4)
    found = [prose(r, r.randint(20, 160)) for _ in range(40)]
    passage = prose(r, 60)
    found += [found[0], found[1], found[1]] + [found[k] + " " + prose(r, 2) for k in range(2, 9)]
    found += [prose(r, 30) + " " + passage + "\n" + prose(r, 30) for _ in range(6)]
    found += ["a b c d e " * 12, "line one\nline one\n\nline  one\t.", "", None, "one", "x" * 300, "é" * 80, "é" * 80, " \n "]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame([(i, t, None, None, None, "w", "f", "s", "l") for i, t in corpus.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rules_measure_like_a_plain_count(documents, corpus):
    rows = {r.doc_id: r for r in quality_rules.judge(documents).collect()}
    for i, text in corpus.items():
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].n_dup_lines) == (
            len(words), len(covered), len(lines) - len(set(lines)))
        assert rows[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_ablation_counts_what_each_rule_alone_rejects(documents):
    ledger = quality_rules.stored_ledger(documents)
    got = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    rows = [r.failures & 3 for r in ledger.collect()]
    assert got == {"few_words": (sum(f & 1 for f in rows), rows.count(1)),
                   "repeated_windows": (sum(f & 2 > 0 for f in rows), rows.count(2))}


def test_identifiers_and_the_terms_that_reveal_them(spark):
    # Made-up people and addresses.
    r = random.Random(1)
    rows = [(i, prose(r, 20) + (f" Zorblax {prose(r, 3)} zorblax@mail.example {prose(r, 15)}" if i % 20 == 0 else "")) for i in range(200)]
    rows += [(900, "card 4111 1111 1111 1111, 4111 1111 1111 1112; ip 10.0.0.255 10.0.0.256 +1 (918) 555-3922"), (901, None)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {x.doc_id: x for x in privacy.span_digest(found).collect()}
    assert got[900].spans == "ip:50:60,card:5:24,phone:72:89"
    assert got[901].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[20].n_email == 1 and got[20].n_revealing == 1 and got[1].n_revealing == 0
    clean = {x.doc_id: x.clean_text for x in privacy.sanitise(found).collect()}
    assert "orblax" not in clean[20] and "[EMAIL]" in clean[20]


def test_terms_near_rare_identifiers_are_judged_and_copies_add_nothing(spark):
    # Made-up people and addresses.
    common = ["alpha", "gamma", "delta", "omega"]
    rows = [(i, f"{' '.join(common)} number{i % 9}x {i}") for i in range(400)]
    rows += [(1000, "alpha Quorvex quorvex@mail.example gamma"), (1001, "alpha Plimsat gamma plimsat@mail.example")]
    rows += [(2000 + i, "delta Brixolo brixolo@mail.example omega") for i in range(30)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {x.doc_id: [(s.kind, s.value) for s in x.revealing] for x in found.collect()}
    assert got[1000] == [("generalised", "Quorvex")] and got[1001] == [("generalised", "Plimsat")]
    assert all(got[2000 + i] == [("generalised", "Brixolo")] for i in range(30)) and got[1] == []


def test_revealing_terms_are_marked_in_every_text(spark):
    # Made-up people and addresses.
    rows = [(i, f"alpha gamma delta omega {i}") for i in range(2000)]
    rows += [(3000 + i, f"delta Brixolo brixolo@mail.example omega {i}") for i in range(6)]
    rows += [(4000, "gamma brixolo delta"), (None, "Brixolo gamma"), (4001, "omega BRIXOLO"), (4001, "omega brixolo alpha")]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() == len(rows)
    clean = {(x.doc_id, x.clean_text) for x in privacy.sanitise(found).collect()}
    assert clean == {(3000 + i, f"delta [TERM] [EMAIL] omega {i}") for i in range(6)} | {
        (4000, "gamma [TERM] delta"), (None, "[TERM] gamma"), (4001, "omega [TERM]"), (4001, "omega [TERM] alpha")}


def test_repeated_passages_equal_a_plain_scan(documents, corpus):
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    seen = set()
    for i, text in corpus.items():
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].kept_sha256) == (len(data), len(gone), hashlib.sha256(kept).hexdigest()), i


def test_marks_take_one_row_per_document_however_many_ranges(spark, documents, corpus, monkeypatch):
    expected = {tuple(r) for r in repeats.remove_repeats(documents).drop("kept").collect()}
    written, store = {}, repeats.stored

    def recorded(frame, path):
        written[path.rpartition("/")[2]] = saved = store(frame, path)
        return saved

    monkeypatch.setattr(repeats, "RANGE_BYTES", 500)
    monkeypatch.setattr(repeats, "stored", recorded)
    assert {tuple(r) for r in repeats.remove_repeats(documents).drop("kept").collect()} == expected
    for step in ("samples", "strings"):
        assert 0 < written[step].count() <= len(corpus)


def test_texts_under_one_id_are_cut_apart(spark):
    r = random.Random(21)
    a, b, c = prose(r, 40), prose(r, 50), prose(r, 60)
    rows = [(1, a), (2, b), (3, a), (3, c + a), (3, c + a), (3, c), (4, c), (None, a)]
    got = Counter((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept).decode() if x.kept is not None else None)
                  for x in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == Counter([(1, len(a), 0, 0, None), (2, len(b), 0, 0, None), (3, len(a), len(a), 1, ""), (3, len(c + a), len(a), 1, c), (3, len(c + a), len(a), 1, c),
                           (3, len(c), 0, 0, None), (4, len(c), len(c), 1, ""), (None, len(a), 0, 0, None)])


def test_near_duplicates_equal_all_pairs(documents, corpus):
    rule = Similarity(shingle_words=3, percent=85)
    rows = {r.doc_id: r for r in near_duplicates.find_groups(documents, rule).collect()}
    sets = {}
    for i, text in corpus.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_packing_is_gapless_and_near_its_bound(documents, corpus):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(packing.pieces(documents, path, 64), 64, part_pieces=40).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(corpus)
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 64
    bound = packing.fewest_sequences(np.array([r.length for r in rows]), 64)
    assert bound <= len(by_sequence) <= bound * 1.1 + 1


def test_encoder_equals_the_tokenizer():
    texts = ["", "  ", "a  b", "x\n\n\ny\n\n", "x \n y", "don't I'll X's", "tab\t\ty \t", "ΑΣ ΑΣ. é", "<|endoftext|> a<|endoftext|>b",
             "a.b,c., d,. ,", "no.. yes,,", "The the. THE, end."]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = Encoder(tokenizer_path(name))
        plain = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert list(encoder.encode(texts)) == plain == list(encoder.encode(texts))


def test_new_words_go_straight_to_the_merge_model():
    text = "Some new words, l'été and Straße.\nThen another line, the last."
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = Encoder(tokenizer_path(name))
        plain = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        list(encoder.encode([",", ".", "\n", "'été"]))
        encoder.tokenizer = None
        assert list(encoder.encode([text])) == [plain]


def test_encoder_cuts_odd_texts_where_the_tokenizer_does():
    # Texts made up for the test from pieces that meet in unusual ways.
    pieces = [" ", "  ", "\n", "\n\n", "\t", "\x1f", "\x00", "a", "Word", "THE", "'s", "'S", "'", "é", "ªº", "µ", "½", "²", "Σ", "ж",
              "e\u0301", "\u0301", "-", ".", ",", "!!", "12", "<|endoftext|>", "<|", "_", "中文", "ß", "İ", "×", "\xad", "😀"]
    r = random.Random(5)
    texts = ["".join(r.choices(pieces, k=r.randint(1, 12))) for _ in range(5000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = Encoder(tokenizer_path(name))
        plain = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert list(encoder.encode(texts)) == plain


def test_token_files_round_trip(spark, documents, corpus, tmp_path):
    path, folder = tokenizer_path("byte_bpe_50k.json"), f"{tmp_path}/tokens"
    token_files.write_token_files(documents, path, folder)
    rows = sorted(token_files.read_index(spark, folder).collect())
    ids = [i + np.array([2], "<u4").tobytes() for i in Encoder(path).encode([t or "" for t in corpus.values()])]
    starts = np.cumsum([0] + [len(i) // 4 for i in ids])
    assert [tuple(r) for r in rows] == [(n, starts[n], len(i) // 4, zlib.crc32(i)) for n, i in enumerate(ids)]
    shard = spark.read.parquet(f"{folder}/manifest").orderBy("first_doc_id").first()
    assert token_files.read_one(folder, shard.file, shard.first_doc_id).tobytes() == ids[shard.first_doc_id]


def test_leaks_are_found_with_a_few_edits(spark):
    r = random.Random(8)
    items = [(i, prose(r, 30)) for i in range(12)]
    rows = [(i, prose(r, 40) + " " + text.upper()[:70] + "q" + text[70:] + ", " + prose(r, 40)) for i, text in items[:8]]
    rows += [(100 + i, prose(r, 80)) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in contamination.find_leaks(docs, bench).collect()} == {(i, i) for i in range(8)}


def test_fewest_edits_equals_the_full_table():
    r = random.Random(2)
    for _ in range(100):
        a, b = (bytes(r.choice(b"abc") for _ in range(r.randint(1, 14))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert contamination.fewest_edits(a, b) == min(row)


def test_secrets_are_masked_and_long_words_stay(spark):
    # Made-up credentials.
    r = random.Random(6)
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]
    rows = [(i, f'{prose(r, 12)} token = "{k}" {prose(r, 9)}') for i, k in enumerate(keys)]
    rows += [(100 + i, f"{prose(r, 9)} {'abcdefgh' * 3 + prose(r, 1)} {prose(r, 9)}") for i in range(30)] + [(500, None)]
    docs = spark.createDataFrame([(*x, "kept") for x in rows], "doc_id long, text string, value string")
    got = {x.doc_id: x.text for x in secret_scan.mask_secrets(docs).collect()}
    assert all(got[i] == text.replace(keys[i], secret_scan.MASK) for i, text in rows[:30])
    assert all(got[i] == text for i, text in rows[30:])


def test_short_and_assigned_secrets_are_masked(spark):
    # Made-up credentials.
    r = random.Random(7)
    forms = ['password = "{}"', "passwd: '{}'", "API_KEY={}", "DB_PASSWORD={}"]
    keys = ["hun!" + hashlib.sha1(str(i).encode()).hexdigest()[:6 + i % 5] + "@x" for i in range(40)]
    keys[2::4] = ["ghp_" + hashlib.sha1(str(i).encode()).hexdigest()[:36] for i in range(10)]
    rows = [(i, f"{prose(r, 12)} {forms[i % 4].format(k)} {prose(r, 9)}") for i, k in enumerate(keys)]
    plain = [(100 + i, f"{prose(r, 9)} {'abcdefgh' * 3 + prose(r, 1)} {prose(r, 9)}") for i in range(40)]
    for docs in (rows, rows + plain):  # without and with examples of both kinds
        got = {x.doc_id: x.text for x in secret_scan.mask_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
        assert got == {i: text.replace(keys[i], secret_scan.MASK) if i < 40 else text for i, text in docs}


def test_classifiers_learn_from_other_folds(spark):
    # Made-up insults mark the toxic texts, symbols the poor ones.
    r = random.Random(3)
    rows = [(i, prose(r, 60) + (" zzyxq vile zzyxq" if i % 3 == 0 else "") + (" ##$$ ##%% &&" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0)) for i, _ in rows] + [(999, None, None)],
                                   "doc_id long, quality int, toxic int")
    for score, label in ((toxicity.score_toxicity, lambda i: i % 3 == 0), (quality_model.score_quality, lambda i: i % 4 > 0)):
        apart = [x for x in score(docs, labels).collect() if x.held_out]
        assert len(apart) > 50 and all(zlib.crc32(str(x.doc_id).encode()) % 5 == 0 for x in apart)
        assert sum(x.predicted == label(x.doc_id) for x in apart) >= 0.95 * len(apart)


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(empty, path, f"{tmp_path}/none")
    results = [quality_rules.judge(empty), privacy.find_personal_data(empty), repeats.remove_repeats(empty),
               near_duplicates.find_groups(empty), packing.pack_documents(empty, path), contamination.find_leaks(empty, items),
               secret_scan.mask_secrets(empty), toxicity.score_toxicity(empty, labels), token_files.read_index(spark, f"{tmp_path}/none")]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, documents, tmp_path):
    spark.createDataFrame([(1, prose(random.Random(9), 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, before = documents, documents.count()
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.columns == documents.columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == before
