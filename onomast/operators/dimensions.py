"""Country and gender dimension tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.operators.frames import broadcast_if_small, union_all
from onomast.tables import NameKind


@dataclass(frozen=True)
class Dimensions:
    """The two dimension tables referenced by the fact tables."""

    countries: DataFrame
    genders: DataFrame

    def countries_with(self, code: str) -> DataFrame:
        """Return the countries whose ISO alpha-2 or subdivision code equals `code`."""
        return self.countries.where(
            (F.col("iso_alpha2") == code) | (F.col("subdivision_code") == code)
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Join dimension attributes for whichever foreign keys are present in `df`.

        `country_id` adds country, country_code, subdivision_code and population; `gender_id` adds
        gender and gender_code. Left joins stop Spark from pushing inferred filters into the plan
        of `df`, which would prevent it from being reused.
        """
        if "country_id" in df.columns:
            countries = self.countries.selectExpr(
                "country_id",
                "name AS country",
                "iso_alpha2 AS country_code",
                "subdivision_code",
                "population",
            )
            df = df.join(broadcast_if_small(countries), "country_id", "left")
        if "gender_id" in df.columns:
            genders = self.genders.selectExpr(
                "gender_id", "label AS gender", "code AS gender_code"
            )
            df = df.join(broadcast_if_small(genders), "gender_id", "left")
        return df

    def listing(self) -> DataFrame:
        """List the values that requests can filter on. `position` orders countries by name and genders by code."""
        countries = self.countries.selectExpr(
            "'country' AS dimension",
            "country_id AS id",
            "iso_alpha2 AS code",
            "name AS label",
            "iso_alpha3",
            "subdivision_code",
        )
        genders = self.genders.selectExpr(
            "'gender' AS dimension", "gender_id AS id", "code", "label"
        )
        sort_key = F.when(F.col("dimension") == "country", F.col("label")).otherwise(
            F.col("code")
        )
        position = F.row_number().over(
            Window.partitionBy("dimension").orderBy(sort_key, "id")
        )
        return union_all([countries, genders]).select(
            "dimension",
            "id",
            position.alias("position"),
            "code",
            "label",
            "iso_alpha3",
            "subdivision_code",
        )


def in_country(code: str) -> Column:
    """Build a predicate matching labelled rows whose country or subdivision code equals `code`."""
    return (F.col("country_code") == code) | (F.col("subdivision_code") == code)


def label_columns(kind: NameKind) -> list[str]:
    """Return the label columns shown in reports for this kind of name."""
    return ["country", "country_code", *(["gender"] if kind.gendered else [])]
