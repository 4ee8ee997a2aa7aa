"""Entity resolution for duplicate jobs and employer name variants.

Rows that share a key are linked to that key's minimum member rather than pairwise, so a key shared
by millions of rows produces millions of edges instead of trillions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from postingflow.functions.identity import employer_key
from postingflow.functions.text import fold, null_to_empty, strip
from postingflow.operators.graph import connected_components, with_component
from postingflow.operators.skew import lookup_join
from postingflow.session import materialize


def _with_min_member_per_key(
    df: DataFrame, key_col: str, member_col: str, output_col: str
) -> DataFrame:
    """Replace `key_col` with `output_col`, the minimum `member_col` per key; null if the key is null or unique."""
    shared_keys = (
        df.filter(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min(member_col).alias(output_col), count("*").alias("sharers"))
        .filter(col("sharers") > 1)
    )
    return lookup_join(df, shared_keys.drop("sharers"), [key_col], "left").drop(key_col)


def duplicate_clusters(jobs: DataFrame) -> DataFrame:
    """Cluster duplicate jobs and set `original_job_id` to the oldest job in each cluster; null for that job itself.

    Jobs are duplicates if they are transitively connected by the same URL or the same title, employer and location.
    """
    title = fold(col("title"))
    employer = employer_key(col("company_name"))
    location = fold(null_to_empty(col("location")))
    listing_key = struct(
        title.alias("title"), employer.alias("employer"), location.alias("place")
    )
    keyed_jobs = materialize(
        jobs.select(
            "job_hash",
            "id",
            monotonically_increasing_id().alias("row"),
            nullif(strip(col("url")), lit("")).alias("url"),
            when((title != "") & employer.isNotNull(), listing_key).alias("listing"),
        )
    )
    # The graph's nodes are the shared URLs and listing keys; only a job that has both forms an edge.
    job_edges = materialize(
        _with_min_member_per_key(
            _with_min_member_per_key(keyed_jobs, "url", "row", "a"),
            "listing",
            "row",
            "b",
        )
    )
    nodes = job_edges.select("job_hash", "id", coalesce("a", "b", "row").alias("node"))
    members = with_component(nodes, "node", connected_components(job_edges))
    clusters = members.groupBy("component").agg(
        F.min("id").alias("oldest"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).select(
        "job_hash",
        "id",
        nullif("oldest", "id").alias("original_job_id"),
        "cluster_size",
    )


def vacancies(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Return (`id`, `vacancy`) for linked jobs, using the connected components of `job_hash` to `original_job_id` links."""
    edges = (
        links.join(jobs.select("job_hash", "id"), "job_hash")
        .select("id", "original_job_id")
        .toDF("a", "b")
    )
    return connected_components(edges).select("node", "component").toDF("id", "vacancy")


def resolve_employer_aliases(postings: DataFrame) -> DataFrame:
    """Map each company alias to its canonical `employer`, the most frequent alias in its cluster.

    Aliases belong to the same employer if they are transitively connected by shared application URLs.
    """
    alias = employer_key(col("company"))
    url = nullif(strip(col("url")), lit(""))
    alias_url_counts = materialize(
        postings.filter(alias.isNotNull())
        .groupBy(alias.alias("alias"), url.alias("url"))
        .count()
    )
    edges = _with_min_member_per_key(
        alias_url_counts.dropna(), "url", "alias", "b"
    ).withColumnRenamed("alias", "a")
    alias_counts = alias_url_counts.groupBy("alias").agg(
        F.sum("count").alias("sightings")
    )
    members = with_component(alias_counts, "alias", connected_components(edges))
    employers = members.groupBy("component").agg(
        min_by("alias", struct(-col("sightings"), "alias")).alias("employer"),
        count("*").alias("alias_count"),
    )
    return lookup_join(members, employers, ["component"]).select(
        "alias", "employer", "sightings", "alias_count"
    )
