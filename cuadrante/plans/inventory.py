"""Decisions about landed files: which to read, which edition is newest, which to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.functions.text import file_name
from cuadrante.sources import landed

READABLE_EXTENSIONS = ["csv", "txt", "dat", "xlsx", "xlsm", "xltm"]
# Words in a file name that mark an index or glossary file rather than data.
SKIP_NAME_WORDS = ["indice", "índice", "glosario"]
MIN_FOLDER_YEAR = 2017
FROZEN_BEFORE = "2025-01-01"


def readable_files(files: DataFrame, min_year: int = MIN_FOLDER_YEAR) -> DataFrame:
    """Landed files a loader may read, repeats of the same landing collapsed to the lowest id."""
    src = F.coalesce(F.col("member"), F.col("path"))
    name = file_name(src)
    folder = F.regexp_replace(src, r"/?[^/]*$", "")
    ext = F.lower(F.regexp_extract(name, r"\.([^./]+)$", 1))
    lowered = F.lower(name)
    old_year = F.exists(
        F.split(folder, "/"), lambda s: s.rlike(r"^\d{4}$") & (s.cast("int") < F.lit(min_year))
    )
    keep = (
        ext.isin(READABLE_EXTENSIONS)
        & ~name.startswith("~$")
        & ~F.exists(F.array(*[F.lit(w) for w in SKIP_NAME_WORDS]), lambda w: lowered.contains(w))
        & ~old_year
    )
    kept = files.filter(keep)
    return kept.groupBy("path", "member").agg(F.min("file_id").alias("file_id")).select(
        "file_id", "path", "member"
    )


def filter_files(spark: SparkSession, root: str) -> DataFrame:
    return readable_files(landed.files(spark, root))


FILTER_FILES_SQL = """
with named as (
  select file_id, path, member,
         regexp_extract(coalesce(member, path), '([^/]*)$', 1) as name,
         regexp_replace(coalesce(member, path), '/?[^/]*$', '') as folder
  from landed_files
), kept as (
  select * from named
  where lower(regexp_extract(name, '\\.([^./]+)$', 1)) in ('csv','txt','dat','xlsx','xlsm','xltm')
    and not starts_with(name, '~$')
    and not (contains(lower(name), 'indice') or contains(lower(name), 'índice') or contains(lower(name), 'glosario'))
    and not list_bool_or(list_transform(string_split(folder, '/'),
            lambda s: regexp_full_match(s, '\\d{4}') and try_cast(s as int) < 2017))
)
select min(file_id) as file_id, path, member from kept group by path, member
"""


def bulletin_editions(files: DataFrame) -> DataFrame:
    """Weekly bulletin files ``BMS_DDMMYYYY.xlsx`` with the date their name carries."""
    name = file_name(F.col("path"))
    pattern = r"^BMS_(\d{8})\.xlsx$"
    fecha = F.try_to_date(F.regexp_extract(name, pattern, 1), "ddMMyyyy")
    return files.filter(name.rlike(pattern)).select("file_id", "path", fecha.alias("fecha")).filter(
        F.col("fecha").isNotNull()
    )


def latest_edition(spark: SparkSession, root: str) -> DataFrame:
    """The newest weekly bulletin of each year: latest date, ties to the highest file id."""
    ed = bulletin_editions(landed.files(spark, root))
    best = ed.groupBy(F.year("fecha").alias("anio")).agg(
        F.max_by(F.struct("file_id", "path", "fecha"), F.struct("fecha", "file_id")).alias("b")
    )
    return best.select("anio", "b.file_id", "b.path", "b.fecha")


LATEST_EDITION_SQL = """
with ed as (
  select file_id, path,
         try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^BMS_(\\d{8})\\.xlsx$', 1), '%d%m%Y')::date as fecha
  from landed_files
  where regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^BMS_\\d{8}\\.xlsx$')
)
select cast(year(fecha) as int) as anio, arg_max(file_id, (fecha, file_id)) as file_id,
       arg_max(path, (fecha, file_id)) as path, max(fecha) as fecha
from ed where fecha is not null group by year(fecha)
"""


def compare_manifests(held_files: DataFrame, listing: DataFrame, frozen_before: str = FROZEN_BEFORE) -> DataFrame:
    """``url, status`` for every url held or listed: frozen, kept, new, unchanged or changed."""
    held = held_files.groupBy("url").agg(
        F.max_by(F.struct("edition", "modified", "etag"), F.struct("modified", "file_id")).alias("h")
    )
    listed = listing.groupBy("url").agg(
        F.max_by(F.struct("etag", "last_modified"), F.col("entry_id")).alias("r")
    )
    j = held.join(listed, "url", "full_outer")
    is_held, is_listed = F.col("h").isNotNull(), F.col("r").isNotNull()
    he, re_ = F.col("h.etag"), F.col("r.etag")

    def present(e):
        return e.isNotNull() & (e != "")

    status = (
        F.when(is_held & (F.col("h.edition") < F.lit(frozen_before).cast("date")), "frozen")
        .when(is_held & ~is_listed, "kept")
        .when(is_listed & ~is_held, "new")
        .when(present(he) & present(re_) & (he == re_), "unchanged")
        .when((~present(he) | ~present(re_)) & (F.col("r.last_modified") == F.col("h.modified")), "unchanged")
        .otherwise("changed")
    )
    return j.select("url", status.alias("status"))


def diff_manifest(spark: SparkSession, root: str) -> DataFrame:
    return compare_manifests(landed.files(spark, root), landed.read_table(spark, root, "remote_listing"))


DIFF_MANIFEST_SQL = """
with held as (
  select url, arg_max_null(edition, (modified, file_id)) as edition, arg_max_null(modified, (modified, file_id)) as modified,
         arg_max_null(etag, (modified, file_id)) as etag, true as is_held
  from landed_files group by url
), listed as (
  select url, arg_max_null(etag, entry_id) as etag, arg_max_null(last_modified, entry_id) as last_modified, true as is_listed
  from remote_listing group by url
)
select coalesce(h.url, r.url) as url,
  case
    when h.is_held and h.edition < date '2025-01-01' then 'frozen'
    when h.is_held and r.is_listed is null then 'kept'
    when r.is_listed and h.is_held is null then 'new'
    when coalesce(h.etag, '') <> '' and coalesce(r.etag, '') <> '' and h.etag = r.etag then 'unchanged'
    when (coalesce(h.etag, '') = '' or coalesce(r.etag, '') = '') and r.last_modified = h.modified then 'unchanged'
    else 'changed'
  end as status
from held h full outer join listed r on h.url = r.url
"""
