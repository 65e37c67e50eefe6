import math
import random
from collections import Counter
from statistics import mean

import pytest
import regex
from pyspark.sql import functions as F

from cardwarden.llm.imatch import (
    IMatch,
    build_idf_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    create_df,
    create_docs_df,
    generate_text,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 25) for _ in range(200)),
        generate_text(rng, 4000),
    ]
    reordered = " ".join(reversed(texts[20].upper().split()))
    return [
        *texts,
        reordered,
        texts[21] * 2 + " th er mistypedword",
        replace_random_words(rng, texts[22], 20),
    ]


def terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def test_fingerprints_match_iff_lexicon_terms_match(spark, texts):
    doc_frequencies = Counter(term for text in texts for term in terms(text))
    lexicon = {
        term for term, count in doc_frequencies.items() if 2 <= count <= len(texts) / 10
    }
    selected_terms = [
        doc_terms & lexicon if len(doc_terms & lexicon) >= 5 else doc_terms
        for doc_terms in map(terms, texts)
    ]
    docs_df = create_docs_df(spark, texts)
    assert len(build_idf_lexicon(docs_df)) == len(lexicon)

    fingerprints = [
        row.fingerprint for row in collect_sorted_by_id(with_fingerprints(docs_df))
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        selected_terms.index(doc_terms) for doc_terms in selected_terms
    ]
    assert (
        fingerprints[-3:-1] == fingerprints[20:22]
        and fingerprints[-1] != fingerprints[22]
    )


def test_similarity_decreases_with_edit_count(spark, texts):
    rng = random.Random(13)
    imatch = IMatch(build_idf_lexicon(create_docs_df(spark, texts)))
    edit_counts = (0, 2, 20, 100, 1000)
    rows = [
        (n, text, replace_random_words(rng, text, n))
        for text in texts[20:60]
        for n in edit_counts
    ]
    pairs_df = create_df(
        spark, [*rows, (0, None, "")], "edits int, one string, other string"
    )
    similarity_col = fingerprint_similarity(
        imatch.fingerprint(F.col("one")), imatch.fingerprint(F.col("other"))
    )
    actual = pairs_df.select("edits", similarity_col).collect()
    means = [
        mean(similarity for edits, similarity in actual if edits == edit_count)
        for edit_count in edit_counts
    ]
    assert means[0] == 1 and means[1] > 0.6 and means[-1] < 0.05
    assert means == sorted(set(means), reverse=True)


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(3).selectExpr("string(id) AS text")
    plan = (
        with_fingerprints(docs_df, IMatch([1, 2]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not regex.search("Python|Arrow|Pandas|Exchange|from_json", plan)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, "b a", "x", "y"), (1, "A, b!", None, None), (1, "A, b!", None, None)]
    docs_df = create_df(
        spark, rows, "doc_id bigint, text string, fingerprint string, term string"
    )
    result_df = with_fingerprints(docs_df)
    assert result_df.columns == docs_df.columns
    assert list(Counter(row.fingerprint for row in result_df.collect()).values()) == [3]
    assert with_fingerprints(create_docs_df(spark, [])).collect() == []


def test_raises_when_lexicon_exceeds_max_terms(spark, texts):
    with pytest.raises(ValueError, match="most_idf"):
        build_idf_lexicon(
            create_docs_df(spark, texts), least_idf=math.log(2), max_terms=10
        )
