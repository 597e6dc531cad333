"""Account relationships through transactions: debit-credit flows and components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def account_pair_flows(lines: DataFrame, with_txids: bool = False) -> DataFrame:
    """Transactions per (debited account, credited account) pair.

    Lines are first reduced to one row per (transaction, account, side) with
    the positive amount already summed, so a transaction with thousands of
    lines contributes one row per distinct account, and the debit-credit
    expansion is over distinct accounts, never over line pairs.
    ``gross_debit`` sums each debit line once per pair.
    """
    rows = lines.filter(F.col("amount").isNotNull())
    debits = rows.filter(F.col("amount") > 0).groupBy("txid", F.col("account").alias("debit_account")).agg(
        F.sum("amount").alias("_pos"))
    credits = rows.filter(F.col("amount") < 0).select("txid", F.col("account").alias("credit_account")).distinct()
    pairs = debits.join(credits, "txid")
    aggs = [F.count(F.lit(1)).alias("n_txids"), F.sum("_pos").cast("decimal(28,2)").alias("gross_debit")]
    if with_txids:
        aggs.append(F.sort_array(F.collect_list("txid")).alias("txids"))
    return pairs.groupBy("debit_account", "credit_account").agg(*aggs)


def rare_account_pairs(lines: DataFrame, max_txids: int = 2) -> DataFrame:
    """Debit-credit pairs seen in at most ``max_txids`` transactions, with those transactions.

    Transaction lists are gathered only for pairs that pass the count
    filter, so no list is longer than ``max_txids``.
    """
    rows = lines.filter(F.col("amount").isNotNull())
    debits = rows.filter(F.col("amount") > 0).select("txid", F.col("account").alias("debit_account")).distinct()
    credits = rows.filter(F.col("amount") < 0).select("txid", F.col("account").alias("credit_account")).distinct()
    pairs = debits.join(credits, "txid")
    counts = pairs.groupBy("debit_account", "credit_account").agg(F.count(F.lit(1)).alias("n_txids")).filter(
        F.col("n_txids") <= max_txids)
    listed = pairs.join(counts, ["debit_account", "credit_account"], "left_semi").groupBy(
        "debit_account", "credit_account").agg(F.sort_array(F.collect_list("txid")).alias("txids"))
    return counts.join(listed, ["debit_account", "credit_account"])


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    ``vertices`` has a column ``v``; ``edges`` has ``src`` and ``dst``
    (treated as undirected).  Each round takes the minimum label over a
    vertex and its neighbours, then shortcuts labels through the label's own
    label, so long chains shrink by a factor each round.  The loop runs until
    no label changes.  Every round is checkpointed to the shared checkpoint
    folder, so a lost executor never costs more than one round.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = vertices.select("v", F.col("v").alias("label")).distinct()
    while True:
        near = und.join(labels.select(F.col("v").alias("dst"), F.col("label").alias("nl")), "dst").groupBy(
            F.col("src").alias("v")).agg(F.min("nl").alias("nl"))
        step = labels.join(near, "v", "left").select(
            "v", F.col("label").alias("was"), F.least("label", "nl").alias("label")).checkpoint(eager=True)
        if step.filter(F.col("label") != F.col("was")).isEmpty():
            return step.select("v", "label")
        roots = step.select(F.col("v").alias("label"), F.col("label").alias("root"))
        labels = step.select("v", "label").join(roots, "label", "left").select(
            "v", F.least("label", "root").alias("label"))


def transaction_account_components(lines: DataFrame) -> DataFrame:
    """Accounts grouped by appearing together in transactions.

    Each transaction links its accounts to its smallest account (a star, not
    all pairs); components of that graph are the components of the
    co-occurrence relation.  ``component`` is the smallest account text in
    it and ``n_accounts`` its size.
    """
    tx_accounts = lines.select("txid", "account").filter(F.col("account").isNotNull()).distinct()
    hubs = tx_accounts.groupBy("txid").agg(F.min("account").alias("hub"))
    edges = tx_accounts.join(hubs, "txid").filter(F.col("account") != F.col("hub")).select(
        F.col("account").alias("src"), F.col("hub").alias("dst")).distinct()
    vertices = tx_accounts.select(F.col("account").alias("v")).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_accounts"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("account"), F.col("label").alias("component"), "n_accounts")
