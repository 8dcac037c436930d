"""Corpus operators against brute-force versions on small rows made up for these tests."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark import TaskContext
from pyspark.sql import functions as F

from salesmarts.llm import (
    decontamination,
    entrypoints,
    language_id,
    licenses,
    mixing,
    quality,
    repeats,
    simhash,
    surrogates,
    token_files,
    url_filter,
)
from salesmarts.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, score string"


def prose(seed: int, words: int, syllables: str = "ba ke li mo nu ra si to") -> str:
    """Invented words, always the same for a seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words))


ODD = [None, "", " \n\t", "x", "É à\u2003ß 漢字", "a a a a a a a a a a a a a a a a a a a a a a", "ab" * 3000]


@pytest.fixture(scope="module")
def texts() -> list:
    base = prose(1, 300)
    near = base.replace(base.split()[40], "changed", 1)
    return [base, near, base, prose(2, 250), prose(3, 40) + "\n" + base[200:900], *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 3), (5, 6), (7, 7), (None, 1), *((i, i + 1) for i in range(20, 60))]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5, **{i: 20 for i in range(20, 61)}}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, no_docs, texts):
    found = by_id(simhash.near_duplicates(docs))
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == dict(enumerate(prints))
    component = list(range(len(texts)))
    for _ in texts:
        for a, p in enumerate(prints):
            component[a] = min(component[b] for b, q in enumerate(prints) if (p ^ q).bit_count() <= simhash.DISTANCE)
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(component))
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(component))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_every_close_pair_meets_in_the_ring(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)) for _ in base]
    near = base ^ np.array(flips, np.uint64)
    rows = [(int(v),) for v in np.concatenate([base, near]).view(np.int64)]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long").distinct()).collect()
    found = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links}
    assert {frozenset((int(a), int(b))) for a, b in zip(base, near)} <= found


def test_repeats_match_brute_force(docs, no_docs, texts):
    found = by_id(repeats.remove_repeats(docs, 60))
    encoded = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 60] for t in encoded for i in range(len(t) - 59))
    for i, text in enumerate(encoded):
        gone = {j for s in range(len(text) - 59) if seen[text[s : s + 60]] > 1 for j in range(s, s + 60)}
        kept = bytes(c for j, c in enumerate(text) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept_text)) == (len(text), len(gone), spans, kept)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_repeats_of_different_texts_under_one_id(spark):
    shared, own = prose(5, 60), prose(6, 900)
    rows = [(1, shared), (1, own + shared), (None, own), (2, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 60).collect()
    expected = [(1, len(shared), len(shared)), (1, len(own + shared), len(shared)), (2, 0, 0)]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in found) == sorted(expected)


def test_quality_statistics(docs, no_docs, texts):
    found = by_id(quality.judge_quality(docs, docs.where("doc_id = 3")))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        repeated = {j + k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(8)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[3].score > found[0].score
    assert quality.judge_quality(no_docs, no_docs).count() == 0


def test_token_files_round_trip(spark, docs, no_docs, texts, scratch):
    from tokenizers import Tokenizer

    path = entrypoints.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    folder = token_files.write_token_files(docs, f"file://{scratch}/tokens", path, shards=3)
    found, start = by_id(token_files.read_token_files(spark, folder)), 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(no_docs, f"file://{scratch}/tokens", path)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_words_are_encoded_as_in_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KNOWN_WORDS", 50)
    with open(entrypoints.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, known, rng = Tokenizer.from_str(definition), {}, random.Random(8)
    pieces = ["a", "b ", " ", "  ", "\n", "\t", " c", "é", "\x1c", "\u3000", "\xad", "\u0120x", "'s", "12", "!", "漢字", *prose(8, 200).split()]
    for _ in range(40):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(100)]
        whole = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
        assert token_files.encode(texts, definition, "<u2", known) == whole
        assert len(known) < 2000


def test_words_are_encoded_once_whatever_follows_them():
    with open(entrypoints.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    known = {}
    token_files.encode(["x word word, word!! word** word.\nThen word;\nThen"], definition, "<u2", known)
    assert [piece for piece in known if "word" in piece] == ["word"]


def test_words_are_encoded_as_in_whole_texts_under_another_rule():
    from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

    tokenizer = Tokenizer.from_file(entrypoints.tokenizer_file())
    camel = pre_tokenizers.Split(Regex(r" ?\p{Lu}?\p{Ll}+[.\n]*|\s+|."), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([camel, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.normalizer = normalizers.NFC()
    texts = ["", "theWord theWord.\nThe other, e\u0301te\u0301  two", " theWord...\n\nend"]
    whole = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
    assert token_files.encode(texts, tokenizer.to_str(), "<u2", {}) == whole


def test_languages(spark, no_docs):
    kinds = {"aa": "ba ke li mo nu ra si to", "bb": "sch ung ein er keit ver ge"}
    rows = [(i, prose(i, 60, kinds[lang]), lang, "") for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows[:20], SCHEMA))
    unseen = spark.createDataFrame([*rows[20:], (90, None, None, ""), (91, "12 %", None, "")], SCHEMA)
    found = by_id(language_id.detect_language(unseen, profiles))
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[20:])
    assert (found[90].lang_pred, found[91].lang_pred, found[91].score) == ("und", "und", 0.0)
    assert language_id.keep_identified(unseen, profiles).count() == 20
    assert language_id.learn_profiles(no_docs).predict("any") == ("und", 0.0)


def test_url_rules_and_model(spark):
    urls = [f"http://{'www.' * (i % 2)}site{i}.example.com/en/{i}" for i in range(60)]
    urls += ["HTTP://A.Example.NET/es/1?x#y", "http://b.net/fr/", "no url", None, "", "x://com", "http://notcom/", "http://www.example.com/en/?q=://z.net/es/"]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), entrypoints.URL_RULES).collect()}
    assert (found[0].rule, found[0].verdict) == ("example.com/en/", "block")
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(60, 68)] == [
        ("a.example.net", "/es/1", "net/es/"), ("b.net", "/fr/", "net/fr/"), ("", "", None), ("", "", None), ("", "", None),
        ("com", "", None), ("notcom", "/", None), ("www.example.com", "/en/", "www.example.com/en/"),
    ]  # fmt: off
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_licenses(spark, no_docs):
    notice = licenses.TEMPLATES["GPL-3.0"]
    rows = [(1, prose(1, 90) + "\n" + notice.upper() + "\n" + prose(2, 9)), (2, prose(3, 200)), (3, None), (4, "Released under the MIT license"), (5, "one two")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.containment) for r in found) == [(1, "GPL-3.0", 1.0), (4, "MIT", 1.0)]
    assert licenses.find_licenses(no_docs).count() == 0


def test_surrogates(spark, no_docs):
    # Names, addresses and numbers are made up for this test.
    rows = [(1, "Mr. John Smith and Frau Anna BERG: john@mail.test, +1 (017) 555-7713."), (2, "Mr. Smith, john@mail.test; 4111 1111 1111 1111"), (3, None), (None, "see 10.1.2.3")]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    first, second = found[1].text, found[2].text
    assert re.fullmatch(r"Mr\. \w+o (\w+) and Frau \w+a [A-Z]+: (\w+@\w+\.example\.com), \+1 \(\d{3}\) \d{3}-\d{4}\.", first)
    assert first.split()[2] == second.split()[1].strip(",") and first.split()[7].strip(",") == second.split()[2].strip(";")
    assert not re.search("John|Smith|Anna|BERG|john|7713|4111 1111", first + second)
    assert found[3].text is None and "10.1.2.3" not in found[None].text
    assert surrogates.replace_personal_data(no_docs, "key").count() == 0


def test_names_without_title_and_families(spark):
    rows = [(1, "Mr. John Smith came. Later Smith's dog left, and John too. Lately Smithson stayed."), (2, "Mr. Smith and Mrs. Smith"), (3, "Smith came Later.")]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    given, surname = re.fullmatch(r"Mr\. (\w+) (\w+) came\. Later \2's dog left, and \1 too\. Lately Smithson stayed\.", found[1].text).groups()
    assert "John" != given and "Smith" != surname and found[1].n_replaced == 3
    assert found[2].text == f"Mr. {surname} and Mrs. {surname}"
    assert (found[3].text, found[3].n_replaced) == (rows[2][1], 0)


def test_formats_of_private_values(spark):
    # All values are made up for this test.
    looks = {
        "AKIA" + "Q7RT" * 4: r"AKIA[0-9A-Z]{16}",
        "ghp_" + "a1B2c3" * 6: r"ghp_(?:[a-z]\d[A-Z]\d[a-z]\d){6}",
        "3782 822463 10005": r"\d{4} \d{6} \d{5}",
        "219-09-9999": r"\d{3}-\d{2}-\d{4}",
        "2001:db8:0:0:1:0:0:1": r"[0-9a-f]{4}:[0-9a-f]{3}(:\d){6}",
        "2001:db8::1": r"[0-9a-f]{4}:[0-9a-f]{3}::\d",
        "+14155550123": r"\+1\d{10}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
        "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}",
    }
    docs = spark.createDataFrame([(i, f"see {value}, ok") for i, value in enumerate(looks)], "doc_id long, text string")
    found = by_id(surrogates.replace_personal_data(docs, "key"))
    for i, (value, look) in enumerate(looks.items()):
        new = re.fullmatch(r"see (.*), ok", found[i].text)[1]
        assert re.fullmatch(look, new) and new != value, (value, new)
        if look[:2] in ("DE", "GB"):
            compact = new.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    plain = "At 12:30:45 std::vector, Order 1234567890, version 1.2.3, ISBN 978-3-16-148410-0, OK."
    same = surrogates.replace_personal_data(spark.createDataFrame([(1, plain)], "doc_id long, text string"), "key").first()
    assert (same.text, same.n_replaced) == (plain, 0)


def test_key_is_in_no_plan(spark):
    values = spark.createDataFrame([("ip", "10.1.2.3")], "kind string, value string")
    drawn = surrogates.draw_surrogates(values, "not-to-be-seen", 0)
    assert drawn.first().surrogate != "10.1.2.3"
    assert "not-to-be-seen" not in drawn._jdf.queryExecution().toString()


def test_colliding_surrogates_are_drawn_again(spark):
    rows = [("given_latin_m", prose(i, 1).title() + str(i)) for i in range(3000)]
    found = surrogates.assign_surrogates(spark.createDataFrame(rows, "kind string, value string"), "key").collect()
    assert len(found) == len({r.surrogate for r in found}) == len(set(rows))


def test_leaks(spark, docs, no_docs):
    item = prose(77, 30) + ". " + prose(78, 6) + "."
    words = item.split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 6)
    rows = [(1, prose(5, 100) + " " + item + " " + prose(6, 100)), (2, prose(7, 50) + " " + reworded), (3, prose(8, 400)), (4, None), (5, "")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    index = decontamination.build_index(corpus, spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(corpus, index).collect()) == [(1, 9), (2, 9)]
    assert sorted(r.doc_id for r in decontamination.drop_leaking(corpus, index).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(no_docs, index).count() == 0


def test_leaks_without_documents_or_benchmark(spark, docs, no_docs):
    benchmark = spark.createDataFrame([(1, prose(77, 40))], "item_id long, text string")
    own = benchmark.selectExpr("item_id as doc_id", "text")
    assert decontamination.find_leaks(own, decontamination.build_index(no_docs, benchmark)).count() == 1
    assert decontamination.drop_leaking(docs, decontamination.build_index(docs, benchmark.limit(0))).count() == docs.count()


def test_latent_space_takes_in_every_passage(spark):
    """The sums over the corpus equal those of one whole matrix of terms, with more documents than fit one step."""
    texts = [prose(i, 1 + 37 * i % 300) for i in range(150)]
    terms = [decontamination._terms(text.encode().split()) for text in texts]
    passages = [t[i : i + 64] for t in terms for i in range(0, len(t), 64)]
    matrix = np.array([np.bincount(t, minlength=decontamination.TERMS) for t in passages], float)
    basis, sizes = np.random.default_rng(1).random((decontamination.TERMS, 3), np.float32), matrix.sum(1, keepdims=True)
    kept = spark.createDataFrame([(t.astype(np.uint16).tobytes(),) for t in [*terms, terms[0][:0]]], "terms binary").repartition(3)
    latent = matrix @ basis / sizes
    assert np.allclose(decontamination._sum_over(kept, decontamination._power, basis, decontamination.TERMS), matrix.T @ latent, rtol=1e-3, atol=1e-3)
    assert np.allclose(decontamination._sum_over(kept, decontamination._moments, basis, 3), (latent * sizes).T @ latent, rtol=1e-3)


def test_latent_space_is_summed_in_few_tasks(spark):
    """A corpus in many files sends no more partial matrices than the cluster has use for."""
    most = 2 * spark.sparkContext.defaultParallelism
    terms = spark.range(5 * most).repartition(5 * most).selectExpr("cast('ab' as binary) as terms")

    def mark_task(texts, weighted, total):
        total[TaskContext.get().partitionId()] += len(texts)

    found = decontamination._sum_over(terms, mark_task, np.zeros((1, 1), np.float32), 5 * most)
    assert found.sum() == 5 * most and np.count_nonzero(found) <= most


def test_leaks_in_upper_case_of_any_script(spark):
    items = [(1, prose(81, 36, "бё ки лю мо ня ру ши") + "."), (2, prose(82, 36, "ßa né lü mø ñu rå") + "."), (3, prose(83, 36, "σά κε λί μο νας") + ".")]
    rows = [(key, prose(key, 100) + " " + text.upper() + " " + prose(key + 20, 100)) for key, text in items] + [(4, prose(84, 200, "бё ки лю мо ня ру ши"))]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    index = decontamination.build_index(corpus, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(corpus, index).collect()) == [(1, 1), (2, 2), (3, 3)]
    assert [r.doc_id for r in decontamination.drop_leaking(corpus, index).collect()] == [4]


def test_hexadecimal_keys_of_either_letter_case(spark):
    # The keys are made up for this test.
    lower, upper = "0a1b2c3d4e5f60718293a4b5c6d7e8f9", "F0E1D2C3B4A5968778695A4B3C2D1E0F"
    found = surrogates.replace_personal_data(spark.createDataFrame([(1, f"{lower} {upper}.")], "doc_id long, text string"), "key").first()
    assert found.n_replaced == 2 and lower not in found.text and upper not in found.text
    assert re.fullmatch(r"[0-9a-f]{32} [0-9A-F]{32}\.", found.text)


def test_quality_threshold_rejects_rare_harmful_words(spark):
    # The insults are made up for this test: one word in twelve of otherwise plain prose.
    plain = {i: prose(i, 120) for i in range(1000, 1300)}
    harmful = {i: " ".join("zargo" if j % 12 == 0 else w for j, w in enumerate(prose(i, 120).split())) for i in range(2000, 2060)}
    docs = spark.createDataFrame([*plain.items(), *harmful.items()], "doc_id long, text string")
    trusted = docs.where("doc_id < 1200").select("doc_id")
    rejected = docs.where("doc_id between 2000 and 2039").selectExpr("doc_id", "'harmful' as kind")
    kept = {r.doc_id for r in quality.judge_quality(docs, trusted, rejected).where("kept").collect()}
    assert len(kept & set(range(1200, 1300))) > 80 and len(kept & set(range(2040, 2060))) < 4


def test_changed_license_text_is_found_at_every_position(spark):
    words = prose(91, 29).split()  # 25 shingles, of which one changed word in the middle leaves 20
    notice = " ".join([*words[:14], "changed", *words[15:]])
    rows = [(i, f"{prose(92, i)} {notice} {prose(93, 40)}") for i in range(13)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"long": " ".join(words)}).collect()
    assert sorted((r.doc_id, r.containment, r.at_word) for r in found) == [(i, 0.8, i) for i in range(13)]


def test_url_contexts_are_counted_apart(spark):
    rng = random.Random(4)
    urls = ["http://" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60)) for _ in range(6000)]
    model = url_filter.fit_url_model(spark.createDataFrame([(u, i % 2 == 0) for i, u in enumerate(urls)], "url string, accepted boolean"))
    taught = [(u, i % 2) for i, u in enumerate(urls) if crc32(u.encode()) % 5]
    wanted = Counter()
    for url, side in taught:
        padded = "\x02" * 5 + url + "\x03"
        wanted.update((padded[i - n : i + 1], side) for i in range(5, len(padded)) for n in range(6))
    for url, _ in taught[:20]:
        padded = "\x02" * 5 + url + "\x03"
        counts = model._seen(url_filter._codes(url)[1])
        assert all(counts[side, n, i - 5] == wanted[padded[i - n : i + 1], side] for i in range(5, len(padded)) for n in range(6) for side in (0, 1))


def test_mixing_meets_targets(spark, no_docs, caplog):
    tokenizer = entrypoints.tokenizer_file()
    kinds = {"a": "ba ke li", "b": "sch ung ein"}
    rows = [(i, prose(i, 50, kinds["ab"[i % 4 == 0]])) for i in range(200)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "ab"[i % 4 == 0]) for i in range(100)], "doc_id long, domain string")
    found = mixing.mixing_rates(docs, labels, {"a": 0.5, "b": 0.5}, tokenizer).collect()
    share = sum(np.array(r.posterior) * r.n_tokens * r.rate for r in found) / sum(r.n_tokens for r in found)
    assert np.allclose(share, 0.5, atol=0.01) and min(r.rate for r in found) >= 0
    assert mixing.mix(no_docs, labels, {"a": 1.0}, tokenizer).count() == 0
    clashing = docs.selectExpr("doc_id", "text", "'x' as copies", "'y' as time", "'z' as row", "1 as rate")
    mixed = mixing.mix(clashing, labels, {"a": 0.5, "b": 0.5}, tokenizer)
    assert mixed.columns == clashing.columns and mixed.count() > 0 and mixed.select("copies", "time", "row", "rate").distinct().count() == 1
    assert not caplog.records
    alike = docs.withColumn("text", F.lit("ba ke li"))  # no rates can part domains that look the same
    mixing.mixing_rates(alike, labels, {"a": 0.1, "b": 0.9}, tokenizer)
    assert "No rates meet the target shares: a" in caplog.text


def test_domain_rates_match_plain_gradient_steps(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(rng.integers(1, 900, 60), rng.dirichlet([0.4, 0.4, 0.4], 60)))]
    target = np.array([0.6, 0.3, 0.1])
    posteriors = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    found = by_id(mixing.fit_rates(posteriors, ["x", "y", "z"], dict(zip("xyz", target.tolist()))))
    n, p = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])
    rate, weighting = np.ones(60), np.linalg.pinv((p * n[:, None]).T @ p / n.sum())
    while np.abs(gap := (rate * n) @ p / n.sum() - target).max() >= mixing.TOLERANCE:
        rate = np.maximum(0, rate - p @ weighting @ gap)
    assert np.allclose([found[i].rate for i in range(60)], rate)


def test_tokens_are_estimated_in_every_script(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(entrypoints.tokenizer_file())
    scripts = ["ba ke li mo nu", "漢 字 文 書 語 学", "ба ке ли мо ну", "กา ขี คู เง จำ"]
    texts = [prose(i, 30 + i, scripts[i % 4]).replace(" ", " " if i % 4 != 1 else "") for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (-1, "")], "doc_id long, text string")
    model = mixing.DomainModel(["all"], np.zeros((mixing.FEATURES + 1, 1), np.float32))
    found = by_id(mixing.domain_posteriors(docs, model, entrypoints.tokenizer_file()))
    assert found[None].n_tokens == found[-1].n_tokens == 1
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1


def test_texts_are_kept_as_hashed_words(spark, docs, texts):
    found = by_id(mixing.hash_words(docs, entrypoints.tokenizer_file()))
    for i, text in enumerate(texts):
        hashes = [crc32(word) % mixing.FEATURES for word in (text or "").encode().lower().split()]
        assert np.frombuffer(found[i].words, np.uint16).tolist() == sorted(hashes)


def test_tokens_of_marks_and_joined_blanks():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(entrypoints.tokenizer_file())
    definition, known = tokenizer.to_str(), {}
    texts = ["a. b, c", ".. a", "a .b", "it's. don't! x?", "\u00e9. \u6f22\u3002 \u6f22.", "a.\n b", "  a.  b. ", "\u00aa. \u01c5: \u02b0; \u0663. a1. 1.", "", " . , .", "a.\nb c"]
    wanted = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert token_files.count_tokens(texts, definition, known).tolist() == [len(ids) for ids in wanted]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in token_files.encode(texts, definition, "<u2", {})] == wanted
    assert token_files.count_tokens([], definition, known).tolist() == []


def test_domains_are_learned_from_every_labelled_document(spark):
    """Only one of the tasks that learn has the document with the word that tells its domain."""
    docs = spark.createDataFrame([(i, "ba ke li" if i % 2 else "sch ung") for i in range(60)] + [(99, "zu zu zu")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(60)] + [(99, "c")], "doc_id long, domain string")
    model = mixing.fit_domains(docs, labels, per_task=10)
    posteriors = [model.posterior(text) for text in (b"sch ung", b"ba ke li", b"zu zu zu")]
    assert model.domains == ["a", "b", "c"] and posteriors[0].argmax() == 0 and posteriors[1].argmax() == 1
    assert posteriors[2][2] > 2 * max(posteriors[0][2], posteriors[1][2])
