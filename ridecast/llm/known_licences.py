"""Catalogues of known licence texts, as DataFrames with ``licence``, ``category`` and ``text`` columns."""

import json
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    map_from_arrays,
    regexp_replace,
    try_element_at,
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unclassified",
    "non_commercial",
    "proprietary",
)

RESERVED = "LicenseRef-All-Rights-Reserved"
RESERVATION = "All rights reserved"

# Maps each SPDX identifier to its category, followed by the aliases used in licence notices.
_LICENCES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "MIT": ("permissive", "Expat"),
    "ISC": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "GPL-2.0": (
        "copyleft",
        "GPLv2",
        "GNU General Public License v2.0",
        "GNU General Public License, version 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GPLv3",
        "GNU General Public License v3.0",
        "GNU General Public License, version 3",
    ),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
}

# Templates for one-line notices, formatted with a licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "License: {}",
)


def load_built_in_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue: full texts of short licences, standard headers of long ones, and one-line notices."""
    texts_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in _built_in_texts()]
    )
    rows = inline(
        from_json(lit(texts_json), "array<struct<licence: string, text: string>>")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(rows)
        .select("licence", _category(), "text")
    )


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``<identifier>.txt`` files, such as the SPDX License List."""
    licence = regexp_replace(col("_metadata.file_name"), r"\.txt$", "").alias("licence")
    texts = spark.read.text(folder, wholetext=True).select(
        licence, col("value").alias("text")
    )
    return texts.select("licence", _category(), "text")


def _category() -> Column:
    categories = {
        licence: category for licence, (category, *_) in _LICENCES.items()
    } | {RESERVED: "proprietary"}
    category_map = map_from_arrays(
        lit(list(categories)), lit(list(categories.values()))
    )
    return coalesce(
        try_element_at(category_map, col("licence")), lit("unclassified")
    ).alias("category")


def _built_in_texts() -> Iterator[tuple[str, str]]:
    yield RESERVED, RESERVATION
    for file in (files(__package__) / "licence_texts").iterdir():
        licence, body = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        for title in (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        ):
            yield licence, f"{title}\n{body}"
    for licence, (_, *aliases) in _LICENCES.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for name in (licence, *aliases):
            for phrase in (
                name,
                f"the {name}",
                f"the {name} License",
                f"a {name} License",
            ):
                yield from (
                    (licence, template.format(phrase)) for template in _NOTICE_TEMPLATES
                )
