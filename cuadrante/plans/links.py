"""Download links on publisher pages: workbook and archive hrefs, made absolute and de-duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.functions.text import file_name
from cuadrante.sources import landed

# A year from 1990 on that is no part of a longer number.
YEAR = r"(?<!\d)(199\d|20\d\d)(?!\d)"
LINK_EXTENSIONS = r"(?i)\.(xlsx|zip)$"
EXCLUDED_NAME_PART = "_anterior"


def page_links(pages: DataFrame) -> DataFrame:
    """One row per double-quoted href of each page, with the page url."""
    return pages.select(
        F.col("url").alias("page_url"),
        F.explode(F.regexp_extract_all(F.col("html"), F.lit(r'href="([^"]*)"'), 1)).alias("href"),
    )


def absolute_url(href, page_url):
    """``href`` resolved against the page: absolute as is, ``/x`` from the host root, else the page folder."""
    host = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]+)", 1)
    folder = F.regexp_replace(page_url, r"[^/]*$", "")
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), href)
        .when(href.startswith("//"), F.concat(F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.\-]*:)", 1), href))
        .when(href.startswith("/"), F.concat(host, href))
        .otherwise(F.concat(folder, href))
    )


def download_links(pages: DataFrame) -> DataFrame:
    """``url, file_name, anio`` for each distinct workbook or archive link."""
    links = page_links(pages)
    href = F.trim(F.col("href"))
    path_part = F.regexp_replace(href, r"[?#].*$", "")
    name = file_name(path_part)
    kept = links.filter(path_part.rlike(LINK_EXTENSIONS) & ~name.contains(EXCLUDED_NAME_PART)).select(
        absolute_url(href, F.col("page_url")).alias("url"), name.alias("file_name")
    )
    distinct = kept.groupBy("url").agg(F.first("file_name").alias("file_name"))
    yr = F.regexp_extract(F.col("file_name"), YEAR, 1)
    return distinct.select("url", "file_name", F.when(yr != "", yr.cast("int")).alias("anio"))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return download_links(landed.read_table(spark, root, "portal_pages"))


def newest_editions(links: DataFrame) -> DataFrame:
    """``publicacion, anio, periodo, file_name, url``: the newest dated link of each publication.

    A publication is the file name before its year; the first number after the year orders the
    editions within it. Of equal editions the alphabetically first url is taken.
    """
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    before, after = (F.regexp_extract(stem, rf"^(.*?){YEAR}(.*)$", k) for k in (1, 3))
    dated = links.filter(F.col("anio").isNotNull()).select(
        F.regexp_replace(F.lower(before), r"[_\-\s]+$", "").alias("publicacion"),
        "anio",
        F.regexp_extract(after, r"\d+", 0).try_cast("int").alias("periodo"),
        "file_name",
        "url",
    )
    newest = F.struct(-F.col("anio"), -F.coalesce("periodo", F.lit(-1)), "url")
    link = F.min_by(F.struct("anio", "periodo", "file_name", "url"), newest)
    return dated.groupBy("publicacion").agg(link.alias("link")).select("publicacion", "link.*")


def latest_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The file to download of every publication that the publisher's pages link."""
    return newest_editions(extract_links(spark, root))
