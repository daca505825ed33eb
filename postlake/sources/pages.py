"""Listing pages as the forum delivered them, read into captured-post rows.

A page is JSON text with the posts of one part of a listing.  Deliveries can
be cut off, be an error page, or come again later with newer numbers.  The
rows have the columns of captured listings, so extraction takes either."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.schemas import LISTING_CAPTURES

# Columns that come from the delivery; all others are fields of the post, named alike but for the id.
_DELIVERED = {"capture_id", "community", "snapshot_date", "listing_rank", "captured_at"}


def parsed(responses: DataFrame) -> DataFrame:
    """``responses`` with ``problem``, why a body cannot be read (null if it
    can), and ``children``, the entries of its listing."""
    tree = F.try_parse_json("body")
    children = F.try_variant_get(F.col("_tree"), "$.children", "array<variant>")
    problem = F.when(F.col("body").isNull(), "no body").when(F.col("_tree").isNull(), "not JSON").when(
        F.col("children").isNull(), "no listing")
    return responses.withColumn("_tree", tree).withColumn("children", children).withColumn("problem", problem).drop("_tree")


def unreadable(responses: DataFrame) -> DataFrame:
    """Deliveries that give no rows, with the ``problem``, for a quarantine."""
    return parsed(responses).where(F.col("problem").isNotNull()).drop("children")


def _field(name: str, kind: str) -> Column:
    return F.try_variant_get(F.col("_data"), f"$.{name}", kind)


def scan_pages(responses: DataFrame) -> DataFrame:
    """The posts of all listings in the columns of captured listings.

    Of the readable deliveries of a page the latest counts.  Posts are ranked
    from 1 within their capture, by page and place; notices take no rank.  A
    post listed twice keeps both rows.  The latest delivery is found in an
    aggregate that combines before the shuffle, and a window never holds more than one capture's listing."""
    readable = parsed(responses).where(F.col("problem").isNull())
    latest = readable.groupBy("capture_id", "page").agg(F.max_by(
        F.struct("community", "snapshot_date", "body", "received_at"), "received_at").alias("_d"))
    # The body goes through the shuffle as text; it is parsed again only for the deliveries that count.
    entries = parsed(latest.select("capture_id", "page", "_d.*")).select(
        "capture_id", "page", "community", "snapshot_date", F.col("received_at").alias("captured_at"),
        F.posexplode("children").alias("_place", "_child"))
    posts = entries.where(F.try_variant_get("_child", "$.kind", "string") == "post").withColumn(
        "_data", F.try_variant_get("_child", "$.data", "variant")).withColumn(
        "listing_rank", F.row_number().over(Window.partitionBy("capture_id").orderBy("page", "_place")))
    return posts.select(*[
        (F.col(f.name) if f.name in _DELIVERED else _field(
            "id" if f.name == "post_id" else f.name, f.dataType.simpleString())).alias(f.name)
        for f in LISTING_CAPTURES])
