"""Player identity resolution: registry ids, name variants and the teammate graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    map_entries,
    map_filter,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from stumpline.algorithms.graphs import (
    connected_components,
    shortest_distances_via_groups,
)
from stumpline.algorithms.joins import join_grouped
from stumpline.functions.dates import valid_date_or_null
from stumpline.functions.names import folded_name
from stumpline.operators.headers import team_sheets
from stumpline.sources.storage import store


def _registered_people() -> Column:
    """Return a match header's registry as an array of (name, person_id), excluding null ids."""
    people = map_filter(
        col("registry")["people"], lambda _, person_id: person_id.isNotNull()
    )
    return map_entries(people).cast("array<struct<name: string, person_id: string>>")


def _deduplicated_registries(matches: DataFrame, *columns: Column) -> DataFrame:
    people = _registered_people().alias("people")
    return matches.select("id", people, *columns).dropDuplicates(["id"])


def resolve_player_ids(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Resolve each name in a match's deliveries to a person id, recording the method in ``how``.

    'exact': the name is in the registry. 'folded': it matches exactly one person after normalising
    case, surrounding spaces and Unicode form. 'unresolved': neither applies.
    """
    player_name = explode(array("batter", "bowler", "non_striker")).alias("name")
    names = (
        balls.select("id", player_name)
        .dropna(subset="name")
        .distinct()
        .repartition("id")
    )
    position = array_position("people.name", col("name")).cast("int")
    names_with_registry = names.join(
        _deduplicated_registries(matches).hint("merge"), "id", "left"
    ).withColumn("exact_id", get("people.person_id", position - 1))

    # Only the few names without an exact match are compared against every registry entry.
    candidate = explode_outer(when(col("exact_id").isNull(), col("people")))
    unmatched_name = when(col("candidate").isNotNull(), col("name"))
    is_normalised_match = folded_name(unmatched_name) == folded_name("candidate.name")
    unambiguous_id = when(F.min("alike_id") == F.max("alike_id"), F.min("alike_id"))
    resolved = (
        names_with_registry.select(
            "id", "name", "exact_id", candidate.alias("candidate")
        )
        .withColumn("alike_id", when(is_normalised_match, col("candidate.person_id")))
        .groupBy("id", "name", "exact_id")
        .agg(unambiguous_id.alias("folded_id"))
    )
    method = (
        when(col("exact_id").isNotNull(), "exact")
        .when(col("folded_id").isNotNull(), "folded")
        .otherwise("unresolved")
    )
    person_id = coalesce("exact_id", "folded_id")
    return resolved.select(
        "id", "name", person_id.alias("person_id"), method.alias("how")
    )


def player_directory(matches: DataFrame) -> DataFrame:
    """Return one row per registered person with their usual name, all spellings and career span.

    ``usual_name`` is the spelling used in the most matches, with ties broken lexicographically.
    The career span covers only matches with a valid date.
    """
    entries = _deduplicated_registries(
        matches, valid_date_or_null("meta_date").alias("date")
    ).select(
        "date",
        col("people.person_id").alias("ids"),
        posexplode("people").alias("place", "entry"),
    )
    # If a match lists a person under several names, count the match only for the first entry.
    is_first_entry = array_position("ids", col("entry.person_id")) == col("place") + 1
    spellings = entries.groupBy("entry.person_id", "entry.name").agg(
        count("*").alias("uses"),
        count_if(is_first_entry).alias("matches"),
        F.min(col("date").cast("date")).alias("first_date"),
        F.max(col("date").cast("date")).alias("last_date"),
    )
    return spellings.groupBy("person_id").agg(
        F.min(struct(-col("uses"), "name"))["name"].alias("usual_name"),
        sort_array(collect_list("name")).alias("names"),
        F.sum("matches").alias("matches"),
        F.min("first_date").cast("string").alias("first_date"),
        F.max("last_date").cast("string").alias("last_date"),
    )


def player_identity_groups(matches: DataFrame) -> DataFrame:
    """Group person ids into connected components linked by shared names.

    Aggregating by name conflates people in a group. ``group_id`` is the group's smallest person id.
    """
    spellings = matches.select(inline(_registered_people())).distinct()
    # Link everyone who shares a name to its smallest person id to avoid generating every pair.
    min_id_per_name = spellings.groupBy("name").agg(
        F.min("person_id").alias("first_bearer")
    )
    edges = store(
        join_grouped(spellings, min_id_per_name, "name").drop("name"), "spellings"
    )
    components = connected_components(edges.toDF("node", "neighbour")).toDF(
        "person_id", "group_id"
    )

    persons = (
        edges.groupBy("person_id")
        .agg(count_if(col("person_id") == col("first_bearer")).alias("own_names"))
        .join(components, "person_id", "left")
        .withColumn("group_id", coalesce("group_id", "person_id"))
    )
    group_counts = persons.groupBy("group_id").agg(
        count("*").alias("n_persons"), F.sum("own_names").alias("n_names")
    )
    persons_with_counts = join_grouped(persons, group_counts, "group_id")
    return persons_with_counts.select("person_id", "group_id", "n_persons", "n_names")


def teammate_distance(matches: DataFrame) -> DataFrame:
    """Compute degrees of separation from the most-capped player through shared squads.

    The distance is null for unreachable players. ``matches`` counts the matches that list a name.
    If several players tie for the most, the lexicographically smallest name is the source node.
    """
    sheets = (
        team_sheets(matches)
        .select("id", array_compact("names").alias("members"))
        .distinct()
    )
    # Squad ids only need to be unique. They are non-deterministic, so materialise them before use.
    squads = store(sheets.withColumn("group", monotonically_increasing_id()), "squads")
    memberships = squads.select("id", explode("members").alias("member"))
    match_counts = memberships.groupBy("member").agg(
        count_distinct("id").alias("matches")
    )
    most_capped = match_counts.orderBy(desc("matches"), "member").limit(1)
    distances = shortest_distances_via_groups(squads, most_capped)
    return match_counts.join(distances, "member", "left").withColumnRenamed(
        "member", "player"
    )
