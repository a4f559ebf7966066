from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_overlap, col, lit

from rowsteward.functions.english import tokens, with_lexemes
from rowsteward.functions.lexemes import extract_lexemes
from rowsteward.functions.stemming import with_stems
from rowsteward.jobs.search import index
from rowsteward.jobs.search.index import StaleIndex
from rowsteward.jobs.search.simple import (
    postings_build,
    postings_search,
    postings_stream,
    text_lexemes,
    text_match,
)
from rowsteward.jobs.search.stemmed import text_search_stemmed
from rowsteward.jobs.tables.generators import random_orders
from rowsteward.sources.inputs import read_table
from tests import plain_stemmer
from tests.support import (
    assert_matches_sql,
    corrupt_files,
    write_input_tables,
    collect_sorted,
    open_stored_table,
)

# word:stem pairs that together cover every stemmer rule.
EXPECTED_STEMS = """
caresses:caress ponies:poni ties:tie cried:cri gas:gas gaps:gap kiwis:kiwi this:this focus:focus by:by
feed:feed agreed:agre plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
sized:size hopping:hop hoping:hope tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file
luxuriating:luxuri exceedingly:exceed reportedly:report owed:owe snowed:snow happy:happi cry:cri say:say enjoying:enjoy
yelled:yell relational:relat conditional:condit rational:ration valency:valenc hesitancy:hesit digitizer:digit
conformably:conform radically:radic differently:differ vilely:vile analogously:analog vietnamization:vietnam
predication:predic operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
formality:formal sensitivity:sensit sensibility:sensibl analogy:analog pedagogy:pedagogi fluently:fluentli
carelessly:careless hopefully:hope triplicate:triplic formative:format demonstrative:demonstr formalize:formal
electricity:electr electrical:electr goodness:good revival:reviv allowance:allow inference:infer airliner:airlin
adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
adoption:adopt opinion:opinion communism:communism activate:activ effective:effect probate:probat rate:rate
cease:ceas controlling:control roll:roll generously:generous generate:generat arsenal:arsenal consolatory:consolatori
conspiracy:conspiraci constable:constabl knightly:knight knives:knive skies:sky dying:die news:news early:earli
innings:inning succeed:succeed succeeded:succeed britains:britain naïvely:naïv
"""


def test_stems(spark):
    expected = sorted(tuple(pair.split(":")) for pair in EXPECTED_STEMS.split())
    words_df = spark.createDataFrame([(word,) for word, _ in expected], "word string")
    assert collect_sorted(with_stems(words_df, "word", "stem")) == expected


def test_stems_of_synthetic_words_match_reference_stemmer(spark):
    roots = [
        "",
        *"a b y ay by hop hopp tax snow troubl gener commun sensat électr controll analog fe".split(),
    ]
    endings = """e s y ed eed ing ly ies ied ss us al ate ation ion tion ative ize er ic ical ity able ibility ent ence
                 ancy ement ism ous ive ful less ness logy""".split()
    words = sorted(
        {"".join(parts) for parts in product(roots, endings, ["", *endings])}
    )
    stems_df = with_stems(
        spark.createDataFrame(pa.table({"word": words})), "word", "stem"
    )
    assert collect_sorted(stems_df) == [
        (word, plain_stemmer.stem(word)) for word in words
    ]


def test_extracts_lexemes_for_each_token_type(spark):
    # The email address and URL are synthetic.
    expected = {
        "The capital of Great Britain.": "capit great britain",
        "Mail j.doe@mail7.example.com, today": "mail j.doe@mail7.example.com today",
        "see https://example.com/docs/a.html": "see example.com/docs/a.html example.com /docs/a.html",
        "in /var/lib/data.conf.": "/var/lib/data.conf",
        "14.7.1 or -1.5e3, 2.50 and 42": "14.7.1 -1.5e3 2.50 42",
        "state-of-the-art engines": "state-of-the-art state art engin",
        "<b class='x'>Running</b> &amp; utf8s": "run utf8s",
        "don't": "",
        "a_" * 20_000 + "ending": "end",
    }
    texts_df = spark.createDataFrame(
        list(enumerate([*expected, None])), "number int, text string"
    )
    actual = collect_sorted(with_lexemes(tokens(texts_df, "text")), "number", "lexeme")
    assert actual == sorted(
        (i, lexeme)
        for i, text in enumerate(expected.values())
        for lexeme in text.split()
    )


def test_stemmed_search_matches_variants_of_all_query_terms(spark, inputs, output):
    texts = [
        "Connected servers",
        "a connection, connecting a server",
        "connect",
        "disconnect server",
        None,
    ]
    write_input_tables(inputs, documents=list(enumerate(texts)))
    matches_df = text_search_stemmed(
        spark, inputs, output, term="the SERVER connections"
    )
    assert collect_sorted(matches_df, "doc_id", "matched_words") == [
        (0, "connected,servers"),
        (1, "connecting,connection,server"),
    ]
    assert text_search_stemmed(
        spark, inputs, output, term="the a", reuse_index=True
    ).isEmpty()


def test_stemmed_search_matches_full_scan(spark, small_dir):
    doc_lexemes = collect_sorted(
        with_lexemes(tokens(read_table(spark, small_dir, "documents"), "text")),
        "doc_id",
        "lexeme",
    )
    expected = sorted(
        {(doc_id,) for doc_id, lexeme in doc_lexemes if lexeme == "thing"}
    )
    assert (
        expected
        and collect_sorted(text_search_stemmed(spark, small_dir), "doc_id") == expected
    )


def test_index_search_matches_full_scan(spark, odd_dir, output):
    postings_build(spark, odd_dir, output, shards=5)
    for term, has_matches in (
        ("CITY", True),
        ("bus ties", True),
        ("été", True),
        ("the", False),
        ("hing", False),
    ):
        scan_matches = collect_sorted(
            text_match(spark, odd_dir, term=term).filter("is_match"), "doc_id"
        )
        assert (
            collect_sorted(
                postings_search(spark, odd_dir, output, term=term, reuse_index=True),
                "doc_id",
            )
            == scan_matches
        )
        assert bool(scan_matches) == has_matches


def test_rebuild_overwrites_index_and_search_reads_one_shard(
    spark, odd_dir, inputs, output
):
    postings_build(spark, odd_dir, output)
    write_input_tables(inputs, documents=[(1, "things and other words here")])
    assert collect_sorted(postings_build(spark, inputs, output)) == [
        ("here", 1),
        ("other", 1),
        ("thing", 1),
        ("word", 1),
    ]
    # Corrupt every file that lacks the lexeme, so the search fails if it reads one.
    for path in Path(output, "postings").rglob("*.parquet"):
        if b"thing" not in path.read_bytes():
            path.write_bytes(bytes(path.stat().st_size))
    assert collect_sorted(
        postings_search(spark, inputs, output, reuse_index=True), "doc_id"
    ) == [(1,)]


def test_adding_lexemes_preserves_all_columns_and_rows(spark, odd_dir, output):
    text_lexemes(spark, odd_dir, output)
    assert_matches_sql(
        open_stored_table(spark, output, "documents").read().drop("lexemes"),
        "FROM documents",
        odd_dir,
    )


def test_plural_term_matches_one_sixth_of_generated_orders(spark):
    orders_df = random_orders(spark.range(30_000), seed=0)
    matches_df = orders_df.filter(
        arrays_overlap(
            extract_lexemes(col("some_text")), extract_lexemes(lit("britains"))
        )
    )
    assert (
        matches_df.count()
        == orders_df.filter(col("some_text").contains("Britain")).count()
        == pytest.approx(5000, rel=0.05)
    )


def test_long_emails_hostnames_and_paths_are_single_tokens(spark):
    # The email address and hostname are synthetic.
    long_tokens = [
        "m" * 70 + "@example.com",
        "a" * 80 + ".b" * 200 + ".example",
        "/var/" + "step." * 20_000 + "x/file",
    ]
    texts_df = spark.createDataFrame(
        [(f"({token}), ",) for token in long_tokens], "text string"
    )
    assert collect_sorted(tokens(texts_df, "text")) == sorted(
        (token,) for token in long_tokens
    )


@pytest.mark.parametrize("search", [postings_search, text_search_stemmed])
def test_search_skips_document_files_without_matches(spark, inputs, output, search):
    for doc_id, text in enumerate(["common words", "a rare word", "common again"]):
        write_input_tables(inputs, documents=[(doc_id, text), (doc_id + 10, "filler")])
    search(spark, inputs, output, shards=3)
    corrupt_files(Path(inputs).rglob("delivery-00[02].parquet"))
    matches_df = search(spark, inputs, output, term="rare", reuse_index=True)
    assert collect_sorted(matches_df, "doc_id", "text") == [(1, "a rare word")]


def test_reused_index_detects_renamed_new_and_rewritten_files(spark, inputs, output):
    for doc_id, text in enumerate(
        ["rare words", "rare words too", "plain", "rare words that go"]
    ):
        write_input_tables(inputs, documents=[(doc_id, text)])
    postings_build(spark, inputs, output, shards=2)
    text_search_stemmed(spark, inputs, output, shards=2)
    write_input_tables(
        write_input_tables(inputs, documents=[(3, "rewritten")]),
        documents=[(9, "new rare words")],
    )
    documents_dir = Path(inputs, "documents.parquet")
    (documents_dir / "delivery-004.parquet").replace(
        documents_dir / "delivery-003.parquet"
    )
    (documents_dir / "delivery-000.parquet").rename(documents_dir / "renamed.parquet")
    matches_df = postings_search(
        spark, inputs, output, term="rare word", reuse_index=True
    )
    assert collect_sorted(matches_df, "doc_id") == [(0,), (1,), (9,)]
    with pytest.raises(StaleIndex):
        text_search_stemmed(spark, inputs, output, term="rare", reuse_index=True)


def test_multi_term_search_handles_dense_and_sparse_blocks_of_streamed_index(
    spark, monkeypatch, inputs, output
):
    def make_text(doc_id: int) -> str:
        return " ".join(
            word
            for word, step in (("even", 2), ("third", 3), ("seldom", 1001))
            if doc_id % step == 0
        )

    for doc_ids in (range(-9000, 20_000), range(20_000, 50_000)):
        postings_stream(
            spark,
            write_input_tables(
                inputs, documents=[(doc_id, make_text(doc_id)) for doc_id in doc_ids]
            ),
            output,
            shards=2,
        )
    monkeypatch.setattr(index, "_MOST_LISTED_FILES", 1)
    for term, step in (("even third", 6), ("third seldom even", 6006)):
        matches_df = postings_search(
            spark, inputs, output, term=term, reuse_index=True
        ).select("doc_id")
        assert collect_sorted(matches_df) == [
            (doc_id,) for doc_id in range(-9000, 50_000) if doc_id % step == 0
        ]
