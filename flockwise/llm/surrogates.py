"""Pseudonymise personal data (PII) with realistic surrogates, consistently across a corpus.

An entity is a kind and a normalised value: ``+1 (408) 555-0100`` and ``408.555.0100`` are the same phone
number. Each entity's surrogate is derived from a secret key, and is regenerated if it collides with any real
value in the corpus or with another entity's surrogate. Mentions of one entity therefore stay consistent,
distinct entities stay distinct, and no one is assigned another person's real number.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    first,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flockwise.functions.columns import column, columns, with_pushdown_barrier
from flockwise.llm.entities import (
    GIVEN_NAME,
    parse_mention,
    has_mentions,
    mention_pattern,
    extract_names,
)
from flockwise.llm.expressions import with_struct_fields
from flockwise.llm.lookalikes import (
    build_given_name_mapping,
    apply_original_format,
    generate_lookalike,
)
from flockwise.llm.steps import settled
from flockwise.operators.joins import salted_join

# After this many collisions, assume the format's value space is saturated and lengthen the surrogate by one character.
DRAWS_PER_LENGTH = 4
MAX_DRAWS = 100


def replace_personal_data(
    documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace PII in the texts and add ``entities``: the ``kind`` and ``surrogate`` of each replacement, in text order.

    Detects names and the kinds listed in ``entities.ENTITY_KINDS``. Once a name is detected in a text, partial
    mentions of it in that text are also replaced. Given names are swapped within the same script and gender.

    Texts without PII, including null and empty ones, pass through unchanged and are neither shuffled nor copied.
    Long texts are not truncated, and all rows are preserved. Ids are only used for partitioning and may be null
    or duplicated. An existing ``entities`` column is replaced, and empty input gives an empty result.

    Protect the key, as well as the query plans and the shared working directory, which contain a digest of the
    key and the rows with PII. Anyone with the key can verify a guess at the original value behind a surrogate.
    """
    if not key:
        raise ValueError("the key must not be empty")
    retained_cols = [name for name in documents.columns if name.lower() != "entities"]
    has_pii = has_mentions(column(text_col))
    pii_documents = documents.filter(has_pii).select(
        struct(
            column(id_col).alias("id"), xxhash64(column(text_col)).alias("digest")
        ).alias("document"),
        struct(*columns(retained_cols)).alias("row"),
    )
    pii_rows = settled(pii_documents, "affected-rows")
    text = col("row")[text_col]
    mentions = settled(
        _extract_mentions(pii_rows.select("document", text.alias("text"))), "mentions"
    )
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)

    entity_key = concat_ws(":", "kind", "value").alias("entity")
    joined = salted_join(
        mentions.select("*", entity_key),
        surrogates.select(entity_key, "surrogate"),
        "entity",
        "left",
    )
    replacement = concat(
        "lead",
        coalesce(
            apply_original_format(col("kind"), col("body"), col("surrogate")), "body"
        ),
    )
    # Deduplicate with collect_set, because duplicate rows produce the same mentions.
    edits = joined.groupBy("document").agg(
        first("names", ignorenulls=True).alias("names"),
        sort_array(
            collect_set(struct("place", "kind", replacement.alias("surrogate")))
        ).alias("edits"),
    )
    rewritten_text = when(col("edits").isNull(), text).otherwise(
        _replace_mentions(text, col("names"), col("edits"))
    )
    entity_edits = F.filter("edits", lambda edit: edit["kind"].isNotNull())
    entities = coalesce(
        transform(entity_edits, lambda edit: edit.dropFields("place")), array()
    )
    pseudonymised = salted_join(pii_rows, edits, "document", "left").select(
        *[
            (rewritten_text if name == text_col else col("row")[name]).alias(name)
            for name in retained_cols
        ],
        entities.alias("entities"),
    )
    return pseudonymised.union(
        documents.filter(~has_pii).select(*columns(retained_cols), array())
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)``.

    Except for given names, a surrogate never equals any entity's real value. When several entities generate the
    same candidate, it goes to the one that sorts first. Rows with a null kind or value are dropped.
    """
    name_mapping = build_given_name_mapping(key)
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    mapped_name = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )[col("value")]
    distinct_entities = settled(entities.dropna().distinct(), "entities")
    assigned = [
        distinct_entities.filter(col("kind") == GIVEN_NAME).withColumn(
            "surrogate", mapped_name
        )
    ]
    pending = distinct_entities.filter(col("kind") != GIVEN_NAME)
    for attempt in range(MAX_DRAWS):
        seed = sha2(concat_ws(":", lit(key_digest), lit(attempt), "kind", "value"), 256)
        candidate = generate_lookalike(
            col("kind"), col("value"), seed, attempt // DRAWS_PER_LENGTH
        )
        reserved = reduce(
            DataFrame.union,
            [df.select("surrogate") for df in assigned],
            distinct_entities.select("value"),
        )
        result = settled(
            _reject_collisions(
                pending.withColumn("draw", candidate), reserved.toDF("draw")
            ),
            "surrogates",
        )
        assigned.append(result.filter("surrogate IS NOT NULL"))
        pending = result.filter("surrogate IS NULL").drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(f"some entities found no free surrogate in {MAX_DRAWS} draws")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention, indexed by ``place``. Only a document's first row has ``names`` populated."""
    with_names = texts.select(
        "document", "text", with_pushdown_barrier({"names": extract_names(col("text"))})
    )
    matches = regexp_extract_all("text", mention_pattern(col("names")), 0)
    exploded = with_names.select(
        "document", "names", posexplode(matches).alias("place", "mention")
    )
    mentions = exploded.withColumn("names", when(col("place") == 0, col("names")))
    return with_struct_fields(mentions, parse_mention(col("mention"))).drop("mention")


def _reject_collisions(candidates: DataFrame, reserved: DataFrame) -> DataFrame:
    """Set each entity's ``surrogate`` to its candidate, or to null if that is reserved or goes to another entity."""
    combined = candidates.unionByName(reserved, allowMissingColumns=True)
    # Reserved values have a null kind, so they sort first. Candidates are random, so window partitions stay small.
    is_first = (
        row_number().over(
            Window.partitionBy("draw").orderBy(asc_nulls_first("kind"), "value")
        )
        == 1
    )
    return combined.select(
        "kind", "value", when(is_first, col("draw")).alias("surrogate")
    ).filter("kind IS NOT NULL")


def _replace_mentions(text: Column, names: Column, edits: Column) -> Column:
    """Split a text on its mentions and interleave the segments with the surrogates."""
    segments = split(text, mention_pattern(names))
    return array_join(
        zip_with(
            segments,
            edits["surrogate"],
            lambda segment, surrogate: concat_ws("", segment, surrogate),
        ),
        "",
    )
