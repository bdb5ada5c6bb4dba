"""City name normalization. ``customers`` is always the output of ``plans.cleaning.clean_customers``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    inline,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    upper,
    when,
)

from orderloom.functions.amounts import sum_money
from orderloom.functions.places import city_key, segments, state_code, parse_zip_prefix
from orderloom.operators.components import connected_components
from orderloom.operators.dedupe import deduplicate_by_min
from orderloom.operators.fence import add_pushdown_barrier
from orderloom.operators.joins import lookup_join
from orderloom.sinks.scratch import materialize, temporary_table

# Number of zip prefixes per area. Typo matching searches an address's own area and the two adjacent ones.
ZIPS_PER_AREA = 64

# Minimum ratio of account counts for merging a name into a similar one. Deletions, insertions and transpositions
# are typical typos, whereas names that differ by one substitution are often two real towns.
TYPO_FREQUENCY_RATIO = 3
SUBSTITUTION_FREQUENCY_RATIO = 30


def find_spelling_variants(customers: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent variant in its state, ignoring case, accents and whitespace."""
    spellings = (
        customers.where("customer_id IS NOT NULL AND customer_city IS NOT NULL")
        .groupBy("customer_state", "customer_city")
        .agg(count("*").alias("n_customers"))
        .withColumn("city_key", city_key("customer_city"))
    )
    spellings = add_pushdown_barrier(spellings).where("city_key <> ''")
    cities = spellings.groupBy("customer_state", "city_key").agg(
        expr(
            "min(struct(-n_customers, customer_city)).customer_city AS preferred_city"
        ),
        expr("count(*) AS n_spellings"),
    )
    return lookup_join(spellings, cities, ["customer_state", "city_key"]).select(
        "customer_state",
        "customer_city",
        "city_key",
        "preferred_city",
        "n_customers",
        "n_spellings",
    )


def resolve_cities(customers: DataFrame) -> DataFrame:
    """Return each account with its most likely city and state, and the resolution method used.

    If the city text includes districts or notes, the segment most often used as a city is selected. Missing
    states are imputed from similar addresses, and a rare name is merged into a more frequent one within one
    edit in the same state and zip area. Resolution runs on distinct addresses, which are joined back to the
    accounts at the end. Accounts without a city stay unresolved.
    """
    address_key = ["customer_city", "given_state", "area"]
    accounts = customers.where("customer_id IS NOT NULL").withColumns(
        {
            "given_state": state_code("customer_state"),
            "area": floor(parse_zip_prefix("customer_zip_code_prefix") / ZIPS_PER_AREA),
        }
    )
    address_counts = accounts.groupBy(*address_key).agg(count("*").alias("n"))
    keyed = address_counts.withColumns(
        {"key": city_key("customer_city"), "address_id": monotonically_increasing_id()}
    )
    with temporary_table(keyed, "addresses") as staged, temporary_table(
        _with_normalized_names(staged), "names"
    ) as normalized:
        addresses = materialize(_impute_states(normalized), "addresses")

    corrected = lookup_join(
        addresses, _find_typo_corrections(addresses), ["state", "name"], "left"
    )
    corrected = corrected.withColumn("city", coalesce("correction", "name"))
    spellings = _compute_mode_by_key(
        corrected.where("correction IS NULL"),
        ["state", "city"],
        "spelling",
        "resolved_city",
    )
    resolution_expr = """CASE WHEN correction IS NOT NULL THEN 'typo' WHEN name <> key THEN 'suffix'
                         WHEN customer_city <> resolved_city THEN 'spelling' ELSE 'unchanged' END AS resolution"""
    resolved = lookup_join(corrected, spellings, ["state", "city"]).selectExpr(
        *address_key, "resolved_city", "state", resolution_expr
    )
    return lookup_join(accounts, resolved, address_key, "left").selectExpr(
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "resolved_city",
        "coalesce(state, given_state) AS resolved_state",
        "coalesce(resolution, 'unresolved') AS resolution",
    )


def revenue_by_resolved_city(
    orders: DataFrame, resolved_accounts: DataFrame
) -> DataFrame:
    """Aggregate revenue per resolved city, along with the portion recorded under other spellings.

    Takes the outputs of ``orders_with_totals`` and ``resolve_cities``.
    """
    account_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum("total_value").alias("revenue")
    )
    misfiled_revenue = when(
        col("customer_city") != col("resolved_city"), col("revenue")
    ).otherwise(0.0)
    return (
        account_totals.join(resolved_accounts, "customer_id")
        .groupBy("resolved_state", "resolved_city")
        .agg(
            count_distinct("customer_city").alias("n_spellings"),
            F.sum("orders").alias("n_orders"),
            sum_money("revenue").alias("total_revenue"),
            sum_money(misfiled_revenue).alias("misfiled_revenue"),
        )
    )


def _with_normalized_names(addresses: DataFrame) -> DataFrame:
    """Add the normalized ``name``, the display ``spelling``, and ``told_state`` (given or parsed from the city).

    The name is the candidate that the most accounts entered as their entire city, ranked first within the
    area and then within the state. Ties go to the candidate least often used as a note, then to the earliest
    segment. Addresses whose city contains no letters are dropped.
    """
    candidates = _split_city_segments(addresses)
    full_names = addresses.selectExpr(
        "key AS name", "area", "given_state AS told_state", "n"
    )
    # Candidates without a state are looked up across all states.
    by_state = full_names.withColumn(
        "told_state", expr("explode(array_distinct(array(told_state, NULL)))")
    )
    frequency_sources = {
        "in_area": (full_names.where("area IS NOT NULL"), ["name", "area"]),
        "in_state": (by_state, ["name", "told_state"]),
        "as_note": (candidates.where("position > 0"), ["name"]),
    }
    for count_col, (source, key) in frequency_sources.items():
        candidates = lookup_join(
            candidates,
            source.groupBy(*key).agg(F.sum("n").alias(count_col)),
            key,
            "left",
        )
    ranking = "in_area, in_state, -zeroifnull(as_note), -position, length(name)"
    best = candidates.groupBy("address_id").agg(
        expr(f"max(struct({ranking}, name, spelling, told_state)) AS best")
    )
    return addresses.join(
        best.select("address_id", "best.name", "best.spelling", "best.told_state"),
        "address_id",
    )


def _split_city_segments(addresses: DataFrame) -> DataFrame:
    """Explode each city text into candidate names, stripping a two-letter suffix that matches the state.

    If the state is missing, both the full and the stripped segment are candidates.
    """
    suffix_pattern = r"(?i)[ -]([a-z]{2})\z"
    exploded = addresses.select(
        "address_id",
        "area",
        "n",
        "given_state",
        posexplode(segments("customer_city")).alias("position", "segment"),
    )
    state = col("given_state")
    suffix = upper(regexp_extract("segment", suffix_pattern, 1))
    original = struct(col("segment").alias("spelling"), state.alias("told_state"))
    stripped = struct(
        regexp_replace("segment", suffix_pattern, "").alias("spelling"),
        suffix.alias("told_state"),
    )
    variants = when(suffix == state, array(stripped)).when(
        state.isNull() & (suffix != ""), array(original, stripped)
    )
    candidates = exploded.select(
        "address_id",
        "area",
        "n",
        "position",
        inline(variants.otherwise(array(original))),
    )
    return add_pushdown_barrier(
        candidates.where(col("spelling").rlike(r"\p{L}")).withColumn(
            "name", city_key("spelling")
        )
    )


def _impute_states(addresses: DataFrame) -> DataFrame:
    """Add ``state``: ``told_state`` if present, else the mode by name and area, then by area, then by name."""
    fallback_keys = {
        "by_both": ["name", "area"],
        "by_area": ["area"],
        "by_name": ["name"],
    }
    imputed = addresses
    for fallback_col, key in fallback_keys.items():
        known_states = addresses.dropna(subset=["told_state", *key])
        imputed = lookup_join(
            imputed,
            _compute_mode_by_key(known_states, key, "told_state", fallback_col),
            key,
            "left",
        )
    return imputed.withColumn("state", coalesce("told_state", *fallback_keys)).drop(
        *fallback_keys
    )


def _find_typo_corrections(addresses: DataFrame) -> DataFrame:
    """Return the ``state``, ``name`` and ``correction`` of each likely typo.

    Uses symmetric delete matching: names one edit apart become equal after deleting a character from either
    or both. Each name is compared only with the most frequent name per deletion variant and area.
    A ``place`` struct identifies a name within a state. Its leading fields are the negated account counts in that
    state and overall, so the minimum is the most frequent. Names that tie on both counts are left unchanged.
    """
    state_counts = addresses.groupBy("state", "name").agg(expr("-sum(n) AS rank"))
    overall_counts = addresses.groupBy("name").agg(expr("-sum(n) AS overall"))
    signature_fields = (
        "length(name) AS length, xxhash64(sort_array(split(name, ''))) AS letters"
    )
    place_expr = f"struct(rank, overall, xxhash64(state, name) AS id, {signature_fields}) AS place"
    places = materialize(
        lookup_join(state_counts, overall_counts, "name").selectExpr(
            "state", "name", place_expr
        ),
        "places",
    )

    occurrences = (
        lookup_join(addresses, places, ["state", "name"])
        .select("state", "area", "place")
        .distinct()
    )
    with temporary_table(_hash_deletion_variants(places), "forms") as variants:
        # Nearly all variants belong to a single name and cannot produce a match, so filter them out.
        shared_hashes = (
            variants.groupBy("form")
            .agg(expr("min(id) < max(id) AS is_shared"))
            .where("is_shared")
        )
        shared_variants = materialize(
            lookup_join(variants, shared_hashes, "form", "left_semi").distinct(),
            "forms",
        )
    occurrences = occurrences.join(shared_variants, col("place.id") == col("id"))
    # An address without a zip prefix has a null area and is matched against its entire state.
    candidates = occurrences.withColumn(
        "area", expr("explode(array(area - 1, area, area + 1, NULL))")
    )
    top_candidates = candidates.groupBy("state", "area", "form").agg(
        F.min("place").alias("winner")
    )

    is_typical_typo = "place.length <> winner.length OR place.letters = winner.letters"
    edges = lookup_join(occurrences, top_candidates, ["state", "area", "form"]).where(
        f"""(winner.rank < place.rank OR winner.overall < place.overall) AND IF({is_typical_typo},
            place.rank = -1 OR winner.rank / place.rank >= {TYPO_FREQUENCY_RATIO},
            winner.rank / place.rank >= {SUBSTITUTION_FREQUENCY_RATIO})"""
    )
    components = connected_components(edges, "place", "winner").toDF("place", "root")
    corrections = places.selectExpr("place AS root", "name AS correction")
    return lookup_join(components.join(places, "place"), corrections, "root").select(
        "state", "name", "correction"
    )


def _hash_deletion_variants(places: DataFrame) -> DataFrame:
    """Return, per place ``id``, a hash (``form``) of its name and of each single-character deletion.

    A string's hash is the XOR of its (character, position) hashes. A deletion leaves earlier characters in
    place and shifts later ones left by one, so two windowed XORs yield all variants in linear time.
    Deleting an appended null sentinel, which hashes to 0, yields the hash of the full name.
    """
    chars_expr = "array_append(split(name, ''), string(NULL))"
    chars = places.selectExpr(
        "place.id", f"posexplode({chars_expr}) AS (position, letter)"
    )
    char_hash, shifted_hash = (
        expr(f"nvl2(letter, xxhash64(letter, position - {shift}), 0)")
        for shift in (0, 1)
    )
    window = Window.partitionBy("id")
    prefix_xor = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        window.orderBy("position")
    )
    return chars.select(
        "id",
        bit_xor(shifted_hash)
        .over(window)
        .bitwiseXOR(prefix_xor)
        .bitwiseXOR(char_hash)
        .alias("form"),
    )


def _compute_mode_by_key(
    addresses: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the account-weighted mode of ``value_col`` per ``key`` as ``output_col``; ties go to the lowest value."""
    totals = addresses.groupBy(*key, col(value_col).alias(output_col)).agg(
        expr("-sum(n) AS rank")
    )
    return deduplicate_by_min(totals, key, ["rank", output_col]).drop("rank")
