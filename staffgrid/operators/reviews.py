"""Reviewers' verdicts on web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.text import utrim

#: Scheme, host with port, and the rest up to a fragment.
ADDRESS = r"(?s)^([hH][tT][tT][pP][sS]?://[^/?#]+)([^#]*)"


def url_labels(reviews: DataFrame) -> DataFrame:
    """The newest verdict on each reviewed page: url, quality, n_reviews.

    Verdicts other than 0 and 1 and addresses without http(s) and a host are
    left out. A page's address has scheme and host in lower case and no
    fragment; path and query stay as they are.
    """
    address = utrim("url")
    page = F.concat(F.lower(F.regexp_extract(address, ADDRESS, 1)), F.regexp_extract(address, ADDRESS, 2))
    return (reviews.filter(F.col("quality").isin(0, 1) & address.rlike(ADDRESS))
            .groupBy(page.alias("url")).agg(F.max_by("quality", "review_id").alias("quality"), F.count("*").alias("n_reviews")))
