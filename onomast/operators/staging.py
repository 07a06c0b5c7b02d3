"""Staging: validate raw text rows, cast the valid ones and deduplicate within each source.

All sources of a kind share one scan and one list of validation rules. Source-specific behavior is defined by a
`CleaningProfile`, selected by the manifest's `staging` column and joined to the rows as a set of flags.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.names import is_plain_name, normalize_name
from onomast.functions.numbers import parse_int
from onomast.manifest import Manifest
from onomast.operators.frames import evaluate_once
from onomast.session import materialize
from onomast.tables import NameKind


@dataclass(frozen=True)
class CleaningProfile:
    """The cleaning rules for one type of source."""

    gendered: bool = False
    checks_characters: bool = True
    allows_dots: bool = True
    strips_suffix: bool = False
    # Blank names and years are rejected as empty, and a year must be exactly four digits.
    strict: bool = False
    # Rows of an undated source are assigned `snapshot_year`, or the current year if that is None.
    dated: bool = True
    snapshot_year: int | None = None
    # The raw column that supplies the measure, if any.
    measured_by: str | None = "count"
    needs_measure: bool = True
    allows_sign: bool = True
    positive_only: bool = False
    # When a missing or zero measure defaults to 1: per "row", or per "name" if none of its rows has a measure.
    defaults_per: str | None = None
    # Duplicate rows are partial counts, so sum them instead of taking the maximum.
    sums_repeats: bool = False


PROFILES = {
    "counted": CleaningProfile(gendered=True),
    "suppressed": CleaningProfile(
        gendered=True,
        strict=True,
        needs_measure=False,
        allows_sign=False,
        defaults_per="row",
    ),
    "census": CleaningProfile(positive_only=True),
    "summed": CleaningProfile(sums_repeats=True),
    "register": CleaningProfile(checks_characters=False),
    # The published rank is used as the count, so the computed rankings of such a source are inverted.
    "rank_only": CleaningProfile(
        strict=True, measured_by="rank", needs_measure=False, defaults_per="row"
    ),
    "presence": CleaningProfile(
        allows_dots=False,
        strict=True,
        dated=False,
        measured_by=None,
        needs_measure=False,
        defaults_per="row",
    ),
    "wiki": CleaningProfile(
        allows_dots=False,
        strips_suffix=True,
        dated=False,
        snapshot_year=2002,
        needs_measure=False,
        defaults_per="name",
    ),
}

BRACKETED_SUFFIX = r"\s*\([^)]*\)\s*\z"
# Matches `name|count|year` of a well-formed row, which every count-based profile accepts if its sex is valid.
WELL_FORMED_ROW_PATTERN = r"\A\p{L}++\|[1-9][0-9]{0,8}+\|[1-9][0-9]{3}\z"

# SQL predicates over a row's raw columns, parsed values and profile. The first match is the rejection reason.
REJECTION_RULES = {
    "name_null": "name IS NULL",
    "sex_null": "gendered AND gender_code IS NULL",
    "count_null": "needs_measure AND measure_text IS NULL",
    "year_null": "dated AND year IS NULL",
    "name_empty": "strict AND name_text = ''",
    "year_empty": "strict AND dated AND trim(year) = ''",
    "name_invalid_chars": (
        "checks_characters AND NOT plain_name AND"
        r""" (name_text NOT RLIKE r"\A[\p{L}'. -]++\z" OR NOT allows_dots AND contains(name_text, '.'))"""
    ),
    "sex_invalid": "gendered AND gender_code NOT IN ('M', 'F')",
    "count_not_positive": "positive_only AND measure < 1",
    "year_invalid_format": (
        "dated AND (year_number IS NULL OR year_number < 1 OR year_number > 9999"
        r" OR strict AND year NOT RLIKE r'\A[0-9]{4}\z')"
    ),
    "count_invalid_format": (
        "measure IS NULL AND (needs_measure OR trim(measure_text) <> '')"
        " OR NOT allows_sign AND (contains(measure_text, '+') OR contains(measure_text, '-'))"
    ),
}


class Staging:
    """The staging views of one raw table. Rows with an unknown source or profile are excluded from all of them."""

    def __init__(
        self, raw: DataFrame, kind: NameKind, manifest: Manifest, current_year: int
    ):
        self.raw = raw
        self.kind = kind
        self.current_year = current_year
        self.manifest = manifest.where(
            lambda source: source.staging in PROFILES
            and PROFILES[source.staging].gendered == kind.gendered
        )

    def restricted_to(self, sources: Manifest) -> Staging:
        """Return these views filtered to `sources`, without reading the raw rows of other sources."""
        filtered_manifest = self.manifest.where(lambda source: source in sources)
        return Staging(
            self.raw.where(filtered_manifest.selected),
            self.kind,
            filtered_manifest,
            self.current_year,
        )

    def in_years(self, years: Collection[int]) -> Staging:
        """Return these views filtered to `years`, without validating the raw rows of other years."""
        is_undated = self._has_profile(lambda profile: not profile.dated)
        snapshot_in_years = self._has_profile(
            lambda profile: (profile.snapshot_year or self.current_year) in years
        )
        year_filter = F.when(is_undated, snapshot_in_years).otherwise(
            parse_int(F.col("year")).isin(*years)
        )
        return Staging(
            self.raw.where(year_filter), self.kind, self.manifest, self.current_year
        )

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a staged row."""
        return [
            "source_id",
            "name",
            *(["gender_code"] if self.kind.gendered else []),
            "year",
        ]

    @property
    def keeps_largest(self) -> bool:
        """Whether, for every source, a staged count is just the maximum count of its accepted rows."""
        profiles = (PROFILES[source.staging] for source in self.manifest)
        return not any(
            profile.sums_repeats or profile.defaults_per == "name"
            for profile in profiles
        )

    @property
    def undated_sources(self) -> Manifest:
        """The sources whose rows are all assigned a single year, regardless of their raw `year` value."""
        return self.manifest.where(lambda source: not PROFILES[source.staging].dated)

    @cached_property
    def checked(self) -> DataFrame:
        """Every raw row with its parsed values and `rejection_reason`, which is null for valid rows."""
        name = F.trim("name")
        without_suffix = F.regexp_replace(name, BRACKETED_SUFFIX, "")
        with_profile = self.manifest.attach(self.raw, _profile_columns()).withColumns(
            {
                "name_text": F.when(F.col("strips_suffix"), without_suffix).otherwise(
                    name
                ),
                "measure_text": F.expr(
                    "CASE measured_by WHEN 'count' THEN count WHEN 'rank' THEN rank END"
                ),
            }
        )
        parsed = evaluate_once(
            with_profile,
            plain_name=is_plain_name(F.col("name_text")),
            gender_code=self._gender_code(),
            year_number=parse_int(F.col("year")),
            measure=parse_int(F.col("measure_text")),
        )
        cases = " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in REJECTION_RULES.items()
        )
        return parsed.withColumn("rejection_reason", F.expr(f"CASE {cases} END"))

    @property
    def rejected(self) -> DataFrame:
        """The rows to quarantine: unmodified raw rows, each with the first validation rule it fails."""
        checked = Staging(
            self.suspects, self.kind, self.manifest, self.current_year
        ).checked
        return checked.where("rejection_reason IS NOT NULL").select(
            *self.raw.columns, "rejection_reason"
        )

    @property
    def suspects(self) -> DataFrame:
        """The raw rows that may fail validation. A single regex filters out well-formed rows without parsing them."""
        is_well_formed = F.concat(
            "name", F.lit("|"), "count", F.lit("|"), "year"
        ).rlike(WELL_FORMED_ROW_PATTERN)
        if self.kind.gendered:
            is_well_formed &= F.col("sex").isin("M", "F")
        is_well_formed &= ~self._has_profile(
            lambda profile: profile.measured_by == "rank"
        )
        return self.raw.where(~is_well_formed.eqNullSafe(True))

    @cached_property
    def accepted(self) -> DataFrame:
        """The valid rows as `key` and `count`, before deduplication. A zero count is treated as missing."""
        valid_rows = self.checked.where("rejection_reason IS NULL")
        return valid_rows.withColumns(self._typed_values()).select(*self.key, "count")

    @property
    def typed(self) -> DataFrame:
        """Like `accepted`, but retains rejected rows with every column except `source_id` set to null."""
        is_valid = F.col("rejection_reason").isNull()
        values = {
            name: F.when(is_valid, value)
            for name, value in self._typed_values().items()
        }
        return self.checked.withColumns(values).select(*self.key, "count")

    @property
    def staged(self) -> DataFrame:
        """One row per `key` with its `count`. Rows are never deduplicated across sources."""
        return self.fill_counts(self.merge_repeats(self.accepted))

    @property
    def claims(self) -> DataFrame:
        """The `key` values, excluding name, of the unvalidated raw rows. A superset of those in `accepted`."""
        raw_keys = self.raw.select(
            "source_id", *(["sex"] if self.kind.gendered else []), "year"
        ).distinct()
        parsed = self.manifest.attach(raw_keys, _profile_columns()).withColumn(
            "year_number", parse_int(F.col("year"))
        )
        candidate_keys = parsed.select(
            "source_id",
            self._gender_code().alias("gender_code"),
            self._year().alias("year"),
        )
        return candidate_keys.where("year BETWEEN 1 AND 9999")

    def merge_repeats(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Deduplicate accepted rows to one per `key`. The result can be merged incrementally with later rows."""
        should_sum = self._has_profile(lambda profile: profile.sums_repeats)
        count = F.when(should_sum, F.sum("count")).otherwise(F.max("count"))
        return df.groupBy(*self.key).agg(count.alias("count"), *extra_aggs)

    def fill_counts(self, merged: DataFrame) -> DataFrame:
        """Fill null counts in deduplicated rows with 1, for sources whose profile defaults per name."""
        default = F.when(
            self._has_profile(lambda profile: profile.defaults_per == "name"), 1
        )
        return merged.withColumn("count", F.coalesce("count", default))

    def _typed_values(self) -> dict[str, Column]:
        text = F.col("name_text")
        name = F.when(F.col("plain_name"), text).otherwise(normalize_name(text))
        return {
            # The fallback is never used. It marks the column as non-nullable, so Spark does not infer a
            # null filter for joins, which would evaluate the normalization twice.
            "name": F.coalesce(name, F.lit("")),
            "gender_code": F.col("gender_code"),
            "year": self._year(),
            "count": F.expr(
                "CASE WHEN measure <> 0 THEN bigint(measure) WHEN defaults_per = 'row' THEN 1 END"
            ),
        }

    def _gender_code(self) -> Column:
        if not self.kind.gendered:
            return F.lit(None).cast("string")
        # Case conversion is expensive even when it is a no-op, so skip it for values that are already valid.
        return F.when(F.col("sex").isin("M", "F"), F.col("sex")).otherwise(
            F.upper(F.trim("sex"))
        )

    def _year(self) -> Column:
        return F.expr(
            f"if(dated, coalesce(year_number, 0), coalesce(snapshot_year, {self.current_year}))"
        )

    def _has_profile(self, predicate: Callable[[CleaningProfile], bool]) -> Column:
        return self.manifest.where(
            lambda source: predicate(PROFILES[source.staging])
        ).selected


class MaterializedStaging(Staging):
    """Staging views for multiple consumers: rows are validated, cast and deduplicated once, into scratch storage."""

    def __init__(self, staging: Staging, merged: DataFrame | None = None):
        super().__init__(
            staging.raw, staging.kind, staging.manifest, staging.current_year
        )
        self.merged = (
            materialize(staging.merge_repeats(staging.accepted))
            if merged is None
            else merged
        )

    def restricted_to(self, sources: Manifest) -> Staging:
        """Return these views filtered to `sources`, reusing the materialized rows."""
        restricted = super().restricted_to(sources)
        return MaterializedStaging(
            restricted, self.merged.where(restricted.manifest.selected)
        )

    @property
    def staged(self) -> DataFrame:
        """The materialized rows, one per `key` with its `count`."""
        return self.fill_counts(self.merged)


def _profile_columns() -> Column:
    """Expand a manifest row's `staging` value into one column per field of its `CleaningProfile`."""

    def to_struct_sql(profile: CleaningProfile) -> str:
        fields = (
            f"{'NULL' if value is None else repr(value)} AS {name}"
            for name, value in asdict(profile).items()
        )
        return f"struct({', '.join(fields)})"

    cases = " ".join(
        f"WHEN '{name}' THEN {to_struct_sql(profile)}"
        for name, profile in PROFILES.items()
    )
    return F.expr(f"inline(array(CASE staging {cases} END))")
