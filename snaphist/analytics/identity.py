"""Entity resolution: identify records that refer to the same company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    when,
)

from snaphist.functions.numbers import is_valid_tax_id
from snaphist.functions.text import extract_digits, fold_text
from snaphist.operators.cleaning import clean_value, filter_valid
from snaphist.operators.graphs import group_connected_members
from snaphist.operators.partitioning import TILE_ROWS, attach, tiled_join
from snaphist.operators.similarity import BUCKET_PAIRS, find_similar_pairs
from snaphist.operators.versions import is_open
from snaphist.registry import PLACEHOLDER_ID, REGISTRY, TAX_ID_PATTERN
from snaphist.storage.scratch import materialize

# Patterns for the legal-form suffixes of company names, matched after `fold_text`.
_FORM_ENDINGS = (
    "s ?a",
    "s ?a ?s",
    "s ?r ?l",
    "s ?h",
    "s ?c",
    "s ?c ?s",
    "s ?c ?a",
    "u ?t",
    "y cia",
    "y otros",
    "coop ltda",
    "cooperativa",
    "asoc civil",
    "asociacion civil",
    "fundacion",
    "mutual",
)

# Captures the three parts of a tax id, allowing padding, separators and suffixes that leave its digits unambiguous.
_WRITTEN_ID = r"(?U)\A\s*0*(3[034])[- ]?([0-9]{8})[- ]?([0-9])(?:\.0+|[A-Za-z]+)?\s*\z"

# Ids ending in six zeros are shared by many companies: the placeholder id, and ids that a spreadsheet
# has rounded to scientific notation such as 3.07E+10.
_STAND_IN_MULTIPLE = 1_000_000

_ADDRESS = ("nb_localidad_dom_fiscal", "nb_calle_dom_fiscal", "nu_calle_dom_fiscal")
_SEAT = ("fh_contrato_social", *_ADDRESS)
_RECORD = ("nu_cuit", "nb_razon_social", *_SEAT)


def resolve_placeholder_ids(cleaned: DataFrame) -> DataFrame:
    """Resolve each valid row with the placeholder id to a real id, if exactly one candidate matches.

    An id is a candidate if it has a valid row, in any period, with the same name and incorporation date.
    Empty names never match.
    """
    join_keys = ["razon_social", "fh_contrato_social"]
    valid_rows = filter_valid(cleaned)
    candidates = (
        valid_rows.filter(col("cuit") != PLACEHOLDER_ID)
        .groupBy(*join_keys)
        .agg(
            count_distinct("cuit").alias("n_candidates"),
            F.min("cuit").alias("candidate"),
        )
    )
    matched = attach(
        valid_rows.filter(col("cuit") == PLACEHOLDER_ID), candidates, join_keys
    ).withColumn(
        "n_candidates", expr("if(razon_social = '', 0, coalesce(n_candidates, 0))")
    )
    return matched.selectExpr(
        "row_id",
        "period",
        "n_candidates",
        "if(n_candidates = 1, candidate, NULL) AS nu_cuit",
    )


def find_recoverable_tax_ids(raw: DataFrame, history: DataFrame) -> DataFrame:
    """The rows whose id is unusable only for how it is written, as in `30-12345678-9` or `30123456789x`.

    `nu_cuit` is that id without its hyphens, padding, trailing letters or `.0`. No digit of it is ever
    taken from a fraction or an exponent. `evidence` says whether a current company has that id and
    the `same_name`, has it under an `other_name`, or the id is `unknown`.
    """
    key_field = REGISTRY.key_field
    name_field = REGISTRY.field("nb_razon_social")
    has_valid_id = (
        is_valid_tax_id(col(key_field.raw), TAX_ID_PATTERN)
        & clean_value(key_field).isNotNull()
    )
    digits = regexp_replace(key_field.raw, _WRITTEN_ID, "$1$2$3")
    recovered = raw.filter(
        ~has_valid_id & col(key_field.raw).rlike(_WRITTEN_ID)
    ).select(
        "row_id",
        "period",
        col(key_field.raw).alias("raw_cuit"),
        digits.try_cast("bigint").alias(key_field.stored),
        clean_value(name_field).alias(name_field.stored),
    )
    current = history.filter(is_open(REGISTRY))
    for evidence, join_keys in (
        ("same_name", [key_field.stored, name_field.stored]),
        ("other_name", [key_field.stored]),
    ):
        recovered = attach(
            recovered,
            current.select(*join_keys, lit(evidence).alias(evidence)).distinct(),
            join_keys,
        )
    best_evidence = coalesce("same_name", "other_name", lit("unknown"))
    return recovered.select(
        "row_id",
        "period",
        "raw_cuit",
        key_field.stored,
        best_evidence.alias("evidence"),
    )


def find_similar_company_names(
    history: DataFrame,
    max_edits: int = 2,
    bucket_pairs: int = BUCKET_PAIRS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find all pairs of current companies with the same incorporation date and names within `max_edits` edits."""
    named_companies = history.filter(
        is_open(REGISTRY) & (col("nb_razon_social") != "")
    ).selectExpr(
        "fh_contrato_social AS day", "nb_razon_social AS name", "nu_cuit AS cuit"
    )
    fuzzy_matches = find_similar_pairs(
        named_companies, ["day"], "name", max_edits, bucket_pairs
    )
    exact_matches = (
        named_companies.groupBy("day", "name")
        .agg(expr("min(cuit) < max(cuit) AS several_keys"))
        .filter("several_keys")
    )
    name_pairs = fuzzy_matches.unionByName(
        exact_matches.selectExpr(
            "day", "name AS text_a", "name AS text_b", "0 AS distance"
        )
    )
    name_pairs = materialize(name_pairs, "similar-names")
    matched_names = name_pairs.selectExpr(
        "day", "explode(array(text_a, text_b)) AS name"
    ).distinct()
    companies = materialize(
        attach(named_companies, matched_names, ["day", "name"], "left_semi").distinct(),
        "paired-companies",
    )
    left, right = (
        materialize(
            attach(
                companies.toDF("day", name_col, key_col),
                name_pairs,
                ["day", name_col],
                "inner",
            ),
            "namesakes",
        )
        for name_col, key_col in (("text_a", "first"), ("text_b", "second"))
    )
    return (
        tiled_join(left, right, name_pairs.columns, tile_rows)
        .filter("if(distance = 0, first < second, first != second)")
        .groupBy(
            least("first", "second").alias("cuit_a"),
            greatest("first", "second").alias("cuit_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def name_key(name: Column) -> Column:
    """Normalize a company name by removing accents, punctuation, spaces and the legal-form suffix."""
    return regexp_replace(fold_text(name), rf" (?:{'|'.join(_FORM_ENDINGS)})\z| ", "")


def link_records(
    cleaned: DataFrame,
    history: DataFrame,
    min_name_length: int = 8,
    max_ids: int = 4,
    max_names: int = 2,
) -> DataFrame:
    """Assign an `entity` id to each distinct record in the snapshots and history.

    Records belong to the same entity if they are transitively linked by these match rules:

    - Same real tax id. This tracks a company across name and address changes.
    - Same `name_key` and incorporation date. This finds secondary ids and placeholder rows.
    - Similar names within one *block* (incorporation date and tax address, see `_SEAT`). The names must
      have the same digits, an edit distance of at most two, and at least `min_name_length` characters.
      Blocks with more than `max_ids` real ids are skipped as registered agents' offices, whose shelf
      companies are distinct despite their similar names.
    - Same block alone, if it has at most one real id and at most `max_names` names. This tracks a
      company without an id across a name change.

    The entity id is the lowest member id in the connected component.
    """
    records = materialize(_distinct_records(cleaned, history), "records")
    named_records = records.filter("name_key != '' AND fh_contrato_social IS NOT NULL")
    with_address = records.dropna(subset=_SEAT).filter(
        "nb_calle_dom_fiscal != '' AND nu_calle_dom_fiscal > 0"
    )
    blocks = with_address.groupBy(*_SEAT).agg(
        count_distinct("real_id").alias("n_ids"),
        count_distinct("name_key").alias("n_names"),
    )
    blocks = materialize(
        blocks.filter((col("n_names") > 1) & (col("n_ids") <= max_ids)), "seats"
    )
    candidates = attach(
        with_address.filter(length("name_key") >= min_name_length),
        blocks,
        _SEAT,
        "left_semi",
    )
    similar_pairs = find_similar_pairs(
        candidates, _SEAT, "name_key", max_edits=2
    ).filter(extract_digits(col("text_a")) == extract_digits(col("text_b")))
    fuzzy_matches = attach(
        with_address,
        similar_pairs.withColumnRenamed("text_b", "name_key"),
        [*_SEAT, "name_key"],
        "inner",
    )
    single_entity_blocks = blocks.filter(
        (col("n_ids") <= 1) & (col("n_names") <= max_names)
    )
    edges = (
        _build_match_keys(named_records, "name", "fh_contrato_social", "name_key")
        .union(_build_match_keys(fuzzy_matches, "name", "fh_contrato_social", "text_a"))
        .union(
            _build_match_keys(
                attach(with_address, single_entity_blocks, _SEAT, "left_semi"),
                "seat",
                *_SEAT,
            )
        )
    )
    components = group_connected_members(materialize(edges.distinct(), "record-links"))
    linked_records = attach(records, components, ["member"]).withColumn(
        "entity", coalesce("group", "member")
    )
    return linked_records.drop("member", "group")


def build_golden_records(linked_records: DataFrame) -> DataFrame:
    """Build one row per entity from `link_records`, with its latest known id, name, date and address, plus counts.

    Each value comes from the latest record that has it, so a newer blank never overwrites a known value.
    `nu_cuit` is null for a company that has never had a real id.
    """
    recency_order = f"last_period, n_rows, xxhash64({', '.join(_RECORD)})"

    def latest_known(value_expr: str, is_known_expr: str) -> Column:
        return expr(
            f"max_by({value_expr}, struct(coalesce({is_known_expr}, false), {recency_order}))"
        )

    entities = linked_records.groupBy("entity").agg(
        latest_known("real_id", "real_id IS NOT NULL").alias("nu_cuit"),
        latest_known("nb_razon_social", "nb_razon_social != ''").alias(
            "nb_razon_social"
        ),
        latest_known("fh_contrato_social", "fh_contrato_social IS NOT NULL").alias(
            "fh_contrato_social"
        ),
        latest_known(
            f"struct({', '.join(_ADDRESS)})", "nb_calle_dom_fiscal != ''"
        ).alias("address"),
        expr("count(DISTINCT real_id) AS n_tax_ids"),
        expr("sum(n_rows) AS n_rows"),
        expr(f"sum(if(nu_cuit = {PLACEHOLDER_ID}, n_rows, 0)) AS n_placeholder_rows"),
        expr("max(last_period) AS last_period"),
    )
    summary_cols = ["n_tax_ids", "n_rows", "n_placeholder_rows", "last_period"]
    return entities.select(
        "entity",
        "nu_cuit",
        "nb_razon_social",
        "fh_contrato_social",
        "address.*",
        *summary_cols,
    )


def _distinct_records(cleaned: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct records that have either a real id, or a name and an incorporation date.

    `member` is the graph node id. It is the real id if there is one, and otherwise a negative hash
    of the name key and date.
    """
    records = (
        history.select(*_RECORD, REGISTRY.load_period)
        .union(
            cleaned.select(
                *(REGISTRY.field(name).cleaned for name in _RECORD), "period"
            )
        )
        .groupBy(*_RECORD)
        .agg(
            count("*").alias("n_rows"), F.max(REGISTRY.load_period).alias("last_period")
        )
    )
    tax_id = col("nu_cuit")
    has_real_id = is_valid_tax_id(
        tax_id.cast("string"), TAX_ID_PATTERN, strict=True
    ) & (tax_id % _STAND_IN_MULTIPLE != 0)
    identifiable = records.filter(
        has_real_id | expr("nb_razon_social != '' AND fh_contrato_social IS NOT NULL")
    )
    with_keys = identifiable.withColumns(
        {
            "real_id": when(has_real_id, tax_id),
            "name_key": name_key(col("nb_razon_social")),
        }
    )
    fallback_hash = (
        "xxhash64(fh_contrato_social, if(name_key = '', nb_razon_social, name_key))"
    )
    return with_keys.withColumn(
        "member",
        expr(f"coalesce(real_id, -1 - shiftrightunsigned({fallback_hash}, 1))"),
    )


def _build_match_keys(
    records: DataFrame, kind: str, *key_cols: Column | str
) -> DataFrame:
    return records.select(
        "member", concat_ws("\x00", lit(kind), *key_cols).alias("link")
    )
