"""Test the license scan against a brute-force comparison of documents and templates."""

from __future__ import annotations

import math
import re

import pytest

from kith.llm import licenses, sql
from kith.llm.license_notices import NOTICES, standard_notices
from kith.llm.licenses import MISS, SEGMENT, WINDOW, choose_lsh_params, scan_licenses
from kith.llm.queries import license_matches
from kith.sources.tables import get_table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    fetch_sorted_sql_rows,
    documents,
    reference_tokenize,
    generate_words,
    shingle_set,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.networks import make_df
from tests.support.sessions import NO_BROADCAST_SETTINGS, configured, get_executed_plan

TEMPLATES_SCHEMA = "license string, template string, text string"


def test_sample_corpus_matches_sql_without_python_udfs(spark, medium_dir):
    matches_df = license_matches(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(matches_df)
    )
    assert rows(matches_df) == fetch_sorted_sql_rows(sql.LICENSE_MATCHES, medium_dir)


def test_finds_exact_and_edited_notices_at_any_offset(spark):
    texts = [
        f"{text_of(1, n)} {replace_random_words(notice.upper().split(), n % 3, n)} {text_of(2, n % 2)}"
        for _, _, notice in NOTICES
        for n in range(12)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{text_of(3, 100_000)}\nAll rights\nreserved",
        "all rights",
    ]
    doc_shingle_sets = [shingle_set(reference_tokenize(text), 3) for text in texts]
    expected = [
        (
            doc_id,
            name,
            kind,
            len(doc_set & template_set),
            len(template_set),
            len(doc_set & template_set) / len(template_set),
        )
        for name, kind, notice in NOTICES
        for template_set in [shingle_set(reference_tokenize(notice), 3)]
        for doc_id, doc_set in enumerate(doc_shingle_sets)
        if len(doc_set & template_set) / len(template_set) >= 0.8
    ]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "license", "words", "band", "window"
    )
    assert any(row[-1] < 1 for row in expected)
    assert rows(scan_licenses(docs, standard_notices(spark))) == sorted(expected)


@pytest.mark.parametrize("size", range(1, SEGMENT + 1))
def test_lsh_params_bound_false_negative_rate_for_least_similar_window(size):
    bands, rows_per_band = choose_lsh_params(size, 0.8)
    overlap = math.ceil(4 * size / 5)
    assert (1 - (overlap / (WINDOW + size - overlap)) ** rows_per_band) ** bands <= MISS


def test_handles_threshold_ties_nulls_and_duplicate_rows(spark):
    template_rows = [("L", None, "a b c d e f g")] * 2 + [
        ("short", "", "a b"),
        (None, None, None),
    ]
    docs = documents(
        spark, [(1, "a b c d e f")] * 2 + [(None, "a b c d e f g"), (2, "a b")]
    )
    matches_df = scan_licenses(
        docs,
        add_conflicting_columns(
            make_df(spark, TEMPLATES_SCHEMA, template_rows), "doc_id"
        ),
    )
    assert rows(matches_df) == [(None, "L", None, 5, 5, 1.0), (1, "L", None, 4, 5, 0.8)]


def test_empty_tables(spark):
    assert scan_licenses(documents(spark, []), standard_notices(spark)).isEmpty()
    assert scan_licenses(
        documents(spark, [(1, "a b c")]), make_df(spark, TEMPLATES_SCHEMA, [])
    ).isEmpty()


def test_joins_large_template_table_without_python_udfs(spark, tmp_path, monkeypatch):
    # Synthetic licenses, 700,000 characters in total.
    template_words = [generate_words(n, 300) for n in range(400)]
    texts = [
        f"{text_of(1000 + n, 50)} {replace_random_words(template_words[9 * n], n, n)}"
        for n in range(40)
    ]
    expected = [
        (
            n,
            f"L{9 * n}",
            "full text",
            overlap,
            len(template_set),
            overlap / len(template_set),
        )
        for n, text in enumerate(texts)
        for template_set in [shingle_set(template_words[9 * n], 3)]
        if (overlap := len(template_set & shingle_set(text.split(), 3)))
        / len(template_set)
        >= 0.8
    ]
    (tmp_path / "texts").mkdir()
    for n, words in enumerate(template_words):
        (tmp_path / "texts" / f"L{n}.txt").write_text("\n".join(words))
    templates_df = licenses.read_templates(spark, str(tmp_path / "texts"))
    templates_df.write.parquet(get_table_path(str(tmp_path), "license_templates"))
    documents(spark, enumerate(texts)).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    original_save, plans = licenses.save, []
    monkeypatch.setattr(
        licenses,
        "save",
        lambda df: plans.append(get_executed_plan(df)) or original_save(df),
    )
    with configured(spark, NO_BROADCAST_SETTINGS):
        matches_df = license_matches(spark, str(tmp_path))
        assert rows(matches_df) == expected and 15 < len(expected) < 30
    plans.append(get_executed_plan(matches_df))
    assert not re.search("Python|Arrow|RDD|Cartesian|INSET", "".join(plans))


def test_identifies_license_by_most_specific_template(spark):
    format_gnu_notice = (
        "This program is free software: you can redistribute it and/or modify\n# it under the "
        "terms of the GNU {}General Public License as published by\n# the Free Software "
        "Foundation, either version {} of the License, or\n# (at your option) any later version."
    ).format
    headers = {name: text for name, kind, text in NOTICES if kind == "header"}
    cases = [
        ("// SPDX-License-Identifier: MIT", {"MIT"}),
        ("// SPDX-License-Identifier: MIT-0", {"MIT-0"}),
        ("SPDX-License-Identifier: GPL-2.0-or-later", {"GPL-2.0"}),
        (format_gnu_notice("", 3), {"GPL-3.0"}),
        (format_gnu_notice("Lesser ", 2.1), {"LGPL-2.1"}),
        (
            f"{format_gnu_notice('', 2)} {format_gnu_notice('Affero ', 3)}",
            {"GPL-2.0", "AGPL-3.0"},
        ),
        (f"All rights reserved. {headers['BSD']}", {"BSD"}),
        (
            f"All rights reserved. {headers['BSD-3-Clause'].replace('. ', '. 2. ')}",
            {"BSD-3-Clause"},
        ),
        (headers["BSD-2-Clause"], {"BSD-2-Clause"}),
        ("(c) Somebody. All rights reserved.", {"proprietary"}),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    actual = rows(licenses.identify_licenses(docs, standard_notices(spark)))
    assert [row[:2] for row in actual] == [
        (n, name) for n, case in enumerate(cases) for name in sorted(case[1])
    ]
