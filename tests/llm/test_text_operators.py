"""Operators on documents and pages against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import re

import numpy as np
import pytest

from strata.llm import byte_bpe, decontaminate, near_copies, quality, shards, surrogates, toxicity
from strata.llm.main_text import main_text

SCHEMA = "doc_id long, text string, id string"
LONG = " ".join(f"w{i}" for i in range(60))


def test_passages_match_brute_force(spark):
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(5, 20))), (2, "Only three words"), (3, None), (4, "")],
                                  "item_id long, text string")
    texts = {1: "x " + LONG.upper() + " y", 2: "here are only THREE words, only three", 3: None, 4: "",
             5: " ".join(f"w{i}" for i in range(5, 14)), 6: "a b " * 40}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(4, "", "x")], SCHEMA)
    found = decontaminate.find_passages(docs, items).collect()
    assert len(found) == 7
    hits = {r.doc_id: (r.n_words, sorted(r.hit_words), sorted(r["items"])) for r in found}
    assert hits == {1: (62, list(range(6, 21)), ["1"]), 2: (7, [2, 3, 4], ["2"]), 3: (0, [], []), 4: (0, [], []),
                    5: (9, [], []), 6: (80, [], [])}
    assert decontaminate.find_passages(docs, items.limit(0)).filter("size(hit_words) > 0").isEmpty()
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {3, 4, 5, 6}


def test_tokens_equal_the_library_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                                mergeable_ranks=byte_bpe.Vocabulary.parse(ranks).ranks)
    texts = ["", None, " a  b\n \nc \n d\t", "it's <|endoftext|> 123,456 naïve—ünïcödé 日本語", "!" * 300, "word " * 3, "x" * 200, "  "]
    coded = byte_bpe.encode(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), ranks)
    for row in byte_bpe.decode(coded, ranks).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_prefix_tokens_follow_appends_and_edits():
    words = byte_bpe.Vocabulary.parse(byte_bpe.read_ranks())
    piece = byte_bpe.PrefixTokens(words, b"unbeliev")
    piece.append(b"ableness")
    assert piece.tokens() == byte_bpe.PrefixTokens(words, b"unbelievableness").tokens() == words.merge(b"unbelievableness")
    piece.edit(2, 4, b"xyz")
    assert piece.tokens() == words.merge(b"unxyzlievableness")


def test_near_copies_are_grouped(spark):
    changed = LONG.replace("w30 ", "other ")
    rows = [(5, LONG, "x"), (3, LONG, "x"), (9, changed, "x"), (4, " ".join(reversed(LONG.split())), "x"), (1, None, "x"),
            (2, None, "x"), (6, "", "x"), (7, "", "x"), (8, "one", "x")]
    found = {r.doc_id: (r.group_id, r.group_size, r.kept)
             for r in near_copies.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {3: (3, 3, True), 5: (3, 3, False), 9: (3, 3, False), 4: (4, 1, True), 1: (1, 1, True), 2: (2, 1, True),
                     6: (6, 2, True), 7: (6, 2, False), 8: (8, 1, True)}


def test_a_family_around_the_threshold_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_copies, "BLOCK_WORDS", 50)
    rng = np.random.default_rng(3)
    texts = []
    for i in range(80):
        words = [f"w{k}" for k in range(200)]
        size = int(rng.integers(11, 25))
        at = int(rng.integers(0, 200 - size))
        words[at:at + size] = [f"new{i}x{k}" for k in range(size)]
        texts.append(words)
    root = list(range(80))
    for i in range(80):
        for j in range(i):
            same = sum(x == y for x, y in zip(texts[i], texts[j]))
            if same / (400 - same) >= 0.8 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < 80
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()}
    assert [found[i] for i in range(80)] == root


def test_copies_with_a_changed_word_in_every_fifteen_are_grouped(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(40):
        words = [f"a{i}b{k}" for k in range(300)]
        changed = list(words)
        for k in rng.choice(300, 20, replace=False):
            changed[k] = "other"
        rows += [(2 * i, " ".join(words), "x"), (2 * i + 1, " ".join(changed), "x")]
    found = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] in (i, i - i % 2) for i in found)
    assert sum(found[2 * i + 1] == 2 * i for i in range(40)) >= 38


def test_similarity_of_exactly_the_threshold_counts():
    runs = np.arange(35, dtype=np.uint64)
    assert near_copies.similarity(runs, runs[:28]) == near_copies.similarity(runs[:28], runs) == 0.8
    assert near_copies.similarity(runs, runs[:27]) == 0.0


def test_a_copy_that_repeats_a_line_is_grouped_with_the_text(spark):
    rows = [(1, LONG, "x"), (2, LONG + " " + " ".join(LONG.split()[:7]), "x")]
    assert {r.group_id for r in near_copies.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}


def test_similar_short_texts_share_a_band():
    rng = np.random.default_rng(5)
    missed = 0
    for _ in range(4000):
        runs = rng.integers(0, 1 << 63, 5).astype(np.uint64)
        missed += not np.intersect1d(near_copies._bands(runs), near_copies._bands(runs[:4])).size
    assert missed < 12


def test_alignment_counts_the_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(30):
        a, b = (rng.integers(0, 6, rng.integers(1, 20)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert near_copies.aligned_words(a, b, 40) == table[-1, -1]


def test_shards_balance_and_keep_copies_together(spark):
    rows = [(i, "x" * (i * 37 % 500), "x") for i in range(400)] + [(1000, None, "x"), (1001, "", "x")]
    found = shards.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 402 and sizes.max() - sizes.min() <= 2
    assert found.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_shards_of_many_blocks_are_combined_in_levels(spark, monkeypatch):
    monkeypatch.setattr(shards, "BLOCKS_AT_ONCE", 3)
    groups = spark.range(500).selectExpr("id as key", "id * 37 % 501 + 1 as size")
    found = shards.assign_shards(groups, shards=4, block_groups=30).join(groups, "key").toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 500 and len(sizes) == 4 and sizes.max() - sizes.min() <= 8


def test_surrogates_are_consistent_and_distinct(spark):
    # All names, numbers and secrets here are made up for the test.
    text = "Mr. John Brown, (265) 555-1234, j.b@mail.example.com, 10.20.30.40, password=abcdef123456, version 2.0"
    rows = [(1, text, "x"), (2, "Mr. Brown wrote from j.b@mail.example.com.", "x"), (3, None, "x"), (4, "", "x"), (5, "plain words", "x")]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    assert not re.search(r"Brown|555-1234|j\.b@|10\.20\.30\.40|abcdef123456", found[1] + found[2])
    assert re.fullmatch(r"Mr\. \w{4} \w{5}, \(\d{3}\) \d{3}-\d{4}, \S+@\S+, 10(\.\d+){3}, password=\w{12}, version 2\.0", found[1])
    assert found[2].split()[1] == found[1].split()[2].strip(",") and found[2].split()[-1][:-1] in found[1]
    assert (found[3], found[4], found[5]) == (None, "", "plain words")


def test_every_value_gets_a_new_surrogate(spark):
    # All names and secrets here are made up for the test.
    consonants = "BCDFGHJKLMNPQRSTVWXYZ"
    texts = ["Mr. Yu", "Ms. Ye", "Mr. Éé", "Ms. Ђе", "password: ********", "Password: ......", "password: 密码密码密码", "10.1.2.3",
             *(f"Mr. {c}i" for c in consonants)]
    found = surrogates.replace_personal_data(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), "key")
    renewed = {r.text for r in found.collect()}
    assert len(renewed) == len(texts) and not renewed & set(texts)


def test_recurring_names_and_other_number_forms_are_replaced(spark):
    # All names and numbers here are made up for the test.
    texts = ["Mr. John Brown met us. Brown left, and Brown's dog too. Browning stayed.", "Dr. Anna Smith and Herr Prof. Dr. Jean-Luc O'Neill. Luc Neill",
             "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "3782 822463 10005", "2001:db8:1:2:3:4:5:6", "fe80::12ab:1",
             "555 123 4567", "06 12 34 56 78", "at 12:34:56 in std::vector, abc::def"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key", count_col="n").collect()}
    john, brown = re.fullmatch(r"Mr\. (\w{3}n) (\w{4}n) met us\. \2 left, and \2's dog too\. Browning stayed\.", found[0].text).groups()
    assert john != "John" and brown != "Brown" and found[0].n == 3
    assert re.fullmatch(r"Dr\. \w{3}a \w{4}h and Herr Prof\. Dr\. \w{3}n-(\w\wc) O'(\w{5})\. \1 \2", found[1].text) and not re.search("Anna|Smith|Jean|Luc|Neill", found[1].text)
    for i in range(2, 9):
        assert found[i].n == 1 and not set(re.findall(r"\d{4,}", texts[i])) & set(re.findall(r"\d{4,}", found[i].text)) - {"2001"}
        assert found[i].text != texts[i]
    assert found[9].text == texts[9]


def _iban_rest(value: str) -> int:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def test_checksums_of_cards_and_ibans(spark):
    # All numbers and names are made up for the test.
    texts = ["Card 4111 1111 1111 1111, order 4111111111111112.", "Pay to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432.",
             "Order 4111111111111112 only.", None, ""]
    documents = spark.createDataFrame([(i, t, "given", "words") for i, t in enumerate(texts)],
                                      "doc_id int, text string, _given string, _words string")
    found = surrogates.replace_personal_data(documents, "key", count_col="n").orderBy("doc_id").collect()
    assert [r.n for r in found] == [1, 2, 0, 0, 0]
    assert [r.text for r in found[2:]] == texts[2:] and found[0]._given == "given" and found[0]._words == "words"
    card, order = re.fullmatch(r"Card (4\d{3} \d{4} \d{4} \d{4}), order (\d+)\.", found[0].text).groups()
    assert card != "4111 1111 1111 1111" and order == "4111111111111112"
    assert spark.sql(f"select luhn_check('{card.replace(' ', '')}')").first()[0]
    ibans = re.fullmatch(r"Pay to (DE\d\d(?: \d{4}){4} \d\d) or (GB\d\d[A-Z]{4}\d{14})\.", found[1].text).groups()
    assert [_iban_rest(i) for i in ibans] == [1, 1] and not set(ibans) & set(re.findall(r"[DG][EB]\d.*?\b", texts[1]))


def test_the_secret_key_lasts_as_long_as_the_session(spark):
    key = surrogates.secret_key(spark)
    assert len(key) >= 8 and surrogates.secret_key(spark) == key


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<title>t</title><div class='cookie-notice'>We use cookies on this page.</div><nav><a href=x>Home</a></nav>"
            "<div><h2>A title</h2><p>First paragraph with enough text to be an article.</p><div class=ad>Buy</div>"
            "<p>Second &amp; last   paragraph.</p></div><div id='comments'><p>What a great article this is!</p></div>")
    assert main_text(page) == "A title\nFirst paragraph with enough text to be an article.\nSecond & last paragraph."
    assert main_text("<article><h1>Hi</h1><p>a<br>b</article><footer>c</footer>") == "Hi\na\nb"
    assert main_text(None) == main_text("") == ""


def test_a_teaser_article_does_not_hide_the_main_text():
    text = "\n".join(f"Paragraph {i} of the main text, long enough to count." for i in range(6))
    block = "<div>" + "".join(f"<p>{line}</p>" for line in text.split("\n")) + "</div>"
    teaser = "<article><p>Read our other story about cats.</p></article>"
    assert main_text(teaser + block) == main_text(block + teaser) == text
    assert main_text(f"<div>Some words outside</div><main><h1>Hi</h1>{block}<p>Bye</p></main><div>(c) us</div>") == f"Hi\n{text}\nBye"


def test_short_closing_lines_are_kept():
    first = "A first paragraph that is long enough to be text."
    assert main_text(f"<div><p>{first}</p><ul><li>one<li>two</ul><p>a</p><p>b</p><p>Stay tuned!</p></div><div>(c) us</div>") == (
        f"{first}\none\ntwo\na\nb\nStay tuned!")
    assert main_text(f"<div><div>{first}</div><div>再见。</div></div>") == f"{first}\n再见。"


def test_links_captions_and_headers_of_an_article_are_kept():
    body = "A paragraph that is long enough to be the text of an article."
    page = (f"<header>Site</header><article><header class='entry-header'><h1><a href=x>Title</a></h1></header><p title=it's>{body}</p>"
            "<p><a href=y>All of this is a link</a></p><figure><img src=z><figcaption>A caption</figcaption></figure></article>")
    assert main_text(page) == f"Title\n{body}\nAll of this is a link\nA caption"
    menu = "".join(f"<li><a href={i}>Page {i}</a>" for i in range(5))
    assert main_text(f"<div><ul>{menu}</ul><h1><a href=x>Title</a></h1><p>{body}</p><p><a href=y>Linked</a></p><p>{body}</p></div>") == (
        f"Title\n{body}\nLinked\n{body}")
    assert main_text("<article><p><a href=x>Only a link</a></p></article>") == "Only a link"


def test_neighbouring_articles_are_both_kept():
    articles = [f"The {n} article has a text of about this length{end}." for n, end in (("first", ""), ("second", ", or a bit more"))]
    assert main_text("".join(f"<article><p>{a}</p></article>" for a in articles)) == "\n".join(articles)
    assert main_text("".join(f"<article><p>{a}</p></article>" for a in articles[::-1])) == "\n".join(articles[::-1])


def test_misspelt_terms_and_quotations():
    automaton = toxicity.Automaton.build([], ["stupid", "worthless"])
    import pyarrow as pa
    words = toxicity.find_words(pa.array(["stupid stupids stuupid stpid studip clever worthles worthlesss"]))
    assert automaton.read(words).tolist() == [2, 2, 1, 1, 0, 0, 1, 2]
    hits = toxicity._features(pa.array(["you stupid", 'he wrote "stupid" there', "", None], pa.string()), automaton)
    assert (hits > 0).tolist() == [[True, False, False], [False, False, True], [False] * 3, [False] * 3]
    # Apostrophes are no quotation marks.
    hits = toxicity._features(pa.array(["You’re a stupid man, aren’t you", "he said ‘ a stupid man ’ there"]), automaton)
    assert (hits > 0).tolist() == [[True, False, False], [False, False, True]]


def test_quality_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = quality.quality_query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    assert found.selectExpr("avg(cast(predicted = quality as double))").first()[0] > 0.92
