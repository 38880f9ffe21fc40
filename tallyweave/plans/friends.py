"""Friend-graph queries over ``friend_lines``. ID lists are returned as sorted, comma-separated strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.jobs import friends as jobs
from tallyweave.models.links import predict_links
from tallyweave.operators import friend_groups, friends, graph, similarity, truss
from tallyweave.operators.sizing import estimate_input_bytes, compute_task_count
from tallyweave.operators.suggestions import suggest_friends
from tallyweave.plans import inputs
from tallyweave.sources import friend_files, replay
from tallyweave.sources.friend_table import CommonFriendsTable
from tallyweave.streaming import friends as streams
from tallyweave.workspace import new_scratch_path, new_scratch_table_name


def _join_with_commas(rows: DataFrame, column: str = "friends") -> DataFrame:
    return rows.withColumn(column, F.array_join(column, ","))


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's common friends, reading several text directories and writing a sorted report."""
    input_dirs = replay.stage_text_folders(
        inputs.table(spark, data_dir, "friend_lines")
    )
    lists_path = new_scratch_path(spark, "lists")
    output_path = new_scratch_path(spark, "shared")
    return _join_with_commas(
        jobs.common_friends(spark, input_dirs, lists_path, output_path)
    )


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate adjacency-list lines, writing valid rows to a typed table and rejected rows with a reason."""
    lines = inputs.table(spark, data_dir, "friend_lines")
    parsed = jobs.load_adjacency(
        lines, new_scratch_path(spark, "lists"), new_scratch_path(spark, "rejected")
    )
    n_friends = F.array_size("friends").cast("bigint").alias("n_friends")
    return _join_with_commas(
        parsed.select("line_id", "status", "person", "friends", n_friends)
    )


def inverted_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each friend to the people who list them, and save it as text."""
    return jobs.save_inverted_lists(
        inputs.load_friend_edges(spark, data_dir), new_scratch_path(spark, "lists")
    )


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the inverted lists, then read them back and generate the pairs of people who list each friend."""
    lists_path = new_scratch_path(spark, "lists")
    friend_files.write_inverted_lists(
        friends.build_inverted_lists(inputs.load_friend_edges(spark, data_dir)),
        lists_path,
    )
    return jobs.build_pairs_from_inverted_lists(spark, lists_path)


def common_friends_of_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common friends of the two endpoints of each edge."""
    return _join_with_commas(
        friends.common_friends_of_links(inputs.load_friend_edges(spark, data_dir))
    )


def common_friends_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common friends, excluding hubs with an in-degree above 25."""
    edges = inputs.load_friend_edges(spark, data_dir)
    return _join_with_commas(
        jobs.find_common_friends_excluding_hubs(
            edges, 25, new_scratch_path(spark, "hubs")
        )
    )


def common_friends_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally add the last week's edges to a common-friends table and return the changed pairs."""
    edges = inputs.load_friend_edges(spark, data_dir)
    is_historical = inputs.arrived_before(inputs.LAST_WEEK_START)
    table = CommonFriendsTable(spark, new_scratch_table_name(spark, "shared"))
    table.create()
    table.add("history", edges.filter(is_historical))
    table.add("last-week", edges.filter(~is_historical))
    return _join_with_commas(table.changes("last-week"), "added")


def common_friends_after_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete people and edges from a common-friends table in weekly batches and return the changed pairs."""
    table = CommonFriendsTable(spark, new_scratch_table_name(spark, "shared"))
    table.create()
    table.add("history", inputs.load_friend_edges(spark, data_dir))
    changed_pairs = jobs.apply_removals(
        table,
        replay.split_into_weekly_batches(
            inputs.table(spark, data_dir, "friend_removals")
        ),
    )
    return _join_with_commas(_join_with_commas(changed_pairs), "removed")


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each person's top five candidates by common-friend count, excluding existing friends."""
    return suggest_friends(inputs.load_friend_edges(spark, data_dir))


def similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of people whose friend lists have a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_people(inputs.load_friend_edges(spark, data_dir))


def approx_similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with a Jaccard similarity of at least 0.5 using MinHash LSH, which may miss a few pairs."""
    return similarity.find_similar_people_by_minhash(
        inputs.load_friend_edges(spark, data_dir)
    ).drop("n_common")


def shared_friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal bicliques in which at least three people all list the same three or more friends."""
    return friend_groups.find_shared_friend_groups(
        inputs.load_friend_edges(spark, data_dir), min_persons=3, min_friends=3
    )


def approx_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many people share a friend with each person, without materializing the pairs."""
    return similarity.estimate_partners(inputs.load_friend_edges(spark, data_dir))


def friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees and generated pair count, to detect hubs and size a common-friends job."""
    return friends.compute_degrees(inputs.load_friend_edges(spark, data_dir))


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    return graph.count_triangles(inputs.load_friend_edges(spark, data_dir))


def friend_tight_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-truss in which every edge is supported by at least three triangles within the subgraph."""
    return truss.find_k_truss(inputs.load_friend_edges(spark, data_dir), min_common=3)


def province_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges within and between provinces, using each student's latest non-null province."""
    records = inputs.table(spark, data_dir, "student_records").dropna(
        subset=["row_key", "province"]
    )
    provinces = records.groupBy("row_key").agg(F.max_by("province", "record_id"))
    edge_counts = friends.count_links_between_groups(
        inputs.load_friend_edges(spark, data_dir), provinces
    )
    return edge_counts.toDF("person_province", "friend_province", "n_edges", "n_mutual")


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friend graph."""
    return graph.components(inputs.load_friend_edges(spark, data_dir))


def friend_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path hop counts from the person with the highest in-degree."""
    return graph.hops(inputs.load_friend_edges(spark, data_dir))


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank score."""
    return graph.compute_pagerank(inputs.load_friend_edges(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities using label propagation."""
    return graph.detect_communities(inputs.load_friend_edges(spark, data_dir))


def friend_community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's conductance and contribution to overall modularity."""
    return graph.compute_community_quality(
        inputs.load_friend_edges(spark, data_dir), friend_communities(spark, data_dir)
    )


def friend_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run link prediction using only the edges that arrived before the last week."""
    historical_edges = inputs.load_friend_edges(spark, data_dir).filter(
        inputs.arrived_before(inputs.LAST_WEEK_START)
    )
    return predict_links(
        historical_edges, training_cutoff=inputs.start_of_day(inputs.THIRD_WEEK_START)
    )


def stream_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the common-friends table from a stream of friend lists."""
    lines = replay.as_stream(inputs.table(spark, data_dir, "friend_lines"))
    table_name = new_scratch_table_name(spark, "shared")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    return _join_with_commas(
        streams.start_common_friends_stream(lines, table_name, checkpoint_path).finish()
    )


def stream_mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when edges become mutual in a stream of friend lists."""
    lines = inputs.table(spark, data_dir, "friend_lines")
    table_name = new_scratch_table_name(spark, "mutual")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    num_partitions = compute_task_count(
        estimate_input_bytes(lines), spark.sparkContext.defaultParallelism
    )
    return streams.start_mutual_links_stream(
        replay.as_stream(lines),
        table_name,
        checkpoint_path,
        state_partitions=num_partitions,
    ).finish()
