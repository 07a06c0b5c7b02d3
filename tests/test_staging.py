"""Tests that the quarantine validates only potentially invalid rows without missing any rejections."""

from itertools import product

import pytest

from onomast.operators.staging import PROFILES
from onomast.plans.context import open_read_views
from onomast.tables import NAME_KINDS
from tests.builders import to_multiset, source


@pytest.mark.parametrize("kind", NAME_KINDS, ids=lambda kind: kind.name)
def test_well_formed_rows_skip_parsing_and_are_valid_in_every_profile(
    spark, make_data, kind
):
    # Synthetic data: well-formed values and similar-looking malformed ones.
    column_values = {
        "source_id": [
            name
            for name, profile in PROFILES.items()
            if profile.gendered == kind.gendered
        ],
        "name": ["Ann", "ÉVA", "B4d", "Ann|1", "", None],
        "sex": ["F", " m", "X", None] if kind.gendered else [None],
        "count": ["7", "0", "+7", "999999999", "9999999999", None],
        "rank": ["first"],
        "year": ["2020", "0000", "20200", "2020\n", None],
    }
    rows = [dict(zip(column_values, row)) for row in product(*column_values.values())]
    manifest = [source(name, staging=name) for name in column_values["source_id"]]
    staging = open_read_views(
        spark, make_data(source_manifest=manifest, **{kind.raw.name: rows})
    ).staging(kind)
    expected_rejected_df = staging.checked.where("rejection_reason IS NOT NULL").select(
        *staging.rejected.columns
    )
    assert to_multiset(staging.rejected) == to_multiset(expected_rejected_df)
    fast_path_df = staging.raw.exceptAll(staging.suspects).select(
        "name", "count", "year"
    )
    assert set(to_multiset(fast_path_df)) == set(
        product(["Ann", "ÉVA"], ["7", "999999999"], ["2020"])
    )
