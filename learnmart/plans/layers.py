"""The warehouse layers as lazily built, memoised DataFrames.

``Layers`` wires the clean, mart and analytics builders over a raw source.
Each layer is built once per ``Layers`` object; surrogate-key steps are
checkpointed inside ``dense_key``, so later consumers read the materialised
dimension and fact rows rather than recomputing the pipeline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.functions import to_long
from learnmart.operators import bounded_broadcast, matching_rows
from learnmart.plans import analytics, clean, mart
from learnmart.session import file_system, scratch
from learnmart.sources import RAW_TABLES, TableSource, build_and_write, read_table, replace_tables
from learnmart.sources.builds import current_build, next_build
from learnmart.sources.tables import table_path

MART_TABLES = ("dim_student_enrollment", "dim_assessment", "dim_site", "fact_assessment", "fact_activity")

# Clean table that each mart table is built from, one row per clean row.
MART_SOURCES = {
    "dim_student_enrollment": "student_info",
    "dim_assessment": "assessments",
    "dim_site": "vle",
    "fact_assessment": "student_assessment",
    "fact_activity": "student_vle",
}

# Tables that landed rows are added to between rebuilds, with the columns that tell which row a changed one replaces.
CHANGE_KEYS = {
    "student_vle": ["id_student", "code_module", "code_presentation", "id_site", "date"],
    "student_assessment": [],
    "fact_activity": ["fact_activity_key"],
    "fact_assessment": [],
}


class Layers:
    """Clean, mart and analytics DataFrames derived from one set of raw tables."""

    def __init__(self, spark: SparkSession, source: TableSource):
        self.spark = spark
        self.source = source

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Layers":
        return cls(spark, TableSource(spark, root))

    def raw(self, name: str) -> DataFrame:
        return self.source.raw(name)

    # -- clean -----------------------------------------------------------
    @cached_property
    def clean_courses(self) -> DataFrame:
        return clean.clean_courses(self.raw("courses"))

    @cached_property
    def clean_assessments(self) -> DataFrame:
        return clean.clean_assessments(self.raw("assessments"))

    @cached_property
    def clean_vle(self) -> DataFrame:
        return clean.clean_vle(self.raw("vle"))

    @cached_property
    def clean_student_info(self) -> DataFrame:
        return clean.clean_student_info(self.raw("student_info"), self.raw("student_registration"))

    @cached_property
    def clean_student_registration(self) -> DataFrame:
        return clean.clean_student_registration(self.raw("student_registration"))

    @cached_property
    def clean_student_assessment(self) -> DataFrame:
        return clean.clean_student_assessment(self.raw("student_assessment"), self.clean_assessments)

    @cached_property
    def clean_student_vle(self) -> DataFrame:
        return clean.clean_student_vle(self.raw("student_vle"))

    def clean(self, name: str) -> DataFrame:
        return getattr(self, f"clean_{name}")

    def clean_tables(self) -> dict[str, DataFrame]:
        return {name: self.clean(name) for name in RAW_TABLES}

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def clean_summary(self) -> DataFrame:
        return clean.clean_summary(self.raw_tables(), self.clean_tables())

    # -- mart ------------------------------------------------------------
    @cached_property
    def dim_student_enrollment(self) -> DataFrame:
        return mart.dim_student_enrollment(self.clean_student_info, self.clean_student_registration)

    @cached_property
    def dim_assessment(self) -> DataFrame:
        return mart.dim_assessment(self.clean_assessments)

    @cached_property
    def dim_site(self) -> DataFrame:
        return mart.dim_site(self.clean_vle)

    @cached_property
    def dim_course(self) -> DataFrame:
        return mart.dim_course(self.clean_courses)

    @cached_property
    def fact_assessment(self) -> DataFrame:
        self.prepare("dim_assessment", "dim_student_enrollment")
        return mart.fact_assessment(self.clean_student_assessment, self.dim_assessment, self.dim_student_enrollment)

    @cached_property
    def fact_activity(self) -> DataFrame:
        self.prepare("dim_student_enrollment", "dim_site")
        return mart.fact_activity(self.clean_student_vle, self.dim_student_enrollment, self.dim_site)

    @cached_property
    def activity_rows(self) -> DataFrame:
        """Resolved activity facts without their surrogate key (all that analytics read)."""
        self.prepare("dim_student_enrollment", "dim_site")
        return mart.resolve_activity(self.clean_student_vle, self.dim_student_enrollment, self.dim_site)

    def activity_on(self, sites: DataFrame) -> DataFrame:
        """Those of ``activity_rows`` that belong to some sites; other clicks are dropped before any shuffle."""
        self.prepare("dim_student_enrollment", "dim_site")
        keys = bounded_broadcast(sites.select(F.col("id_site").alias("_site"), *[F.col(c).alias(f"_{c}") for c in mart.COURSE]))
        same = to_long("id_site") == F.col("_site")
        for c in mart.COURSE:
            same = same & (F.col(c) == F.col(f"_{c}"))
        clicks = clean.clean_student_vle(self.raw("student_vle").join(keys, same, "left_semi"))
        return mart.resolve_activity(clicks, self.dim_student_enrollment, self.dim_site)

    @cached_property
    def submission_rows(self) -> DataFrame:
        """Resolved submission facts without their surrogate key."""
        self.prepare("dim_assessment", "dim_student_enrollment")
        return mart.resolve_submissions(self.clean_student_assessment, self.dim_assessment, self.dim_student_enrollment)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)

    def prepare(self, *names: str) -> None:
        """Build the named layers side by side (each build runs its own jobs, e.g. key assignment)."""
        pending = [n for n in names if n not in self.__dict__]
        if len(pending) < 2:
            for n in pending:
                getattr(self, n)
            return
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            for future in [pool.submit(getattr, self, n) for n in pending]:
                future.result()

    # -- analytics ---------------------------------------------------------
    @cached_property
    def engagement_performance(self) -> DataFrame:
        self.prepare("dim_student_enrollment", "dim_assessment", "dim_site")
        return analytics.engagement_performance(
            self.dim_student_enrollment, self.dim_assessment, self.activity_rows, self.submission_rows
        )

    @cached_property
    def activity_over_time(self) -> DataFrame:
        return analytics.activity_over_time(self.activity_rows, self.dim_student_enrollment, self.dim_site)


class StoredLayers(Layers):
    """Layers that are written to a warehouse folder and read back from it.

    ``refresh_clean`` and ``refresh_mart`` replace every table of their layer
    at once, so rerunning them leaves the same tables, and a refresh that fails
    leaves the previous ones. Facts are always rebuilt together with their
    dimensions, which keeps surrogate keys consistent.
    """

    def __init__(self, spark: SparkSession, source: TableSource, warehouse: str):
        super().__init__(spark, source)
        self.warehouse = warehouse.rstrip("/")

    def layer_root(self, layer: str) -> str:
        """The folder that holds the current tables of a layer."""
        return current_build(self.spark, f"{self.warehouse}/{layer}")

    def refresh_clean(self) -> DataFrame:
        """Write the seven clean tables (assessments before submissions) and return the clean summary."""
        # Clean assessments feed the submissions' due days, but inside one plan, so
        # all seven tables can be written side by side.
        with next_build(self.spark, f"{self.warehouse}/clean") as root:
            replace_tables({name: self.clean(name) for name in RAW_TABLES}, root)
        return clean.clean_summary(self.raw_tables(), self.stored_tables("clean", RAW_TABLES))

    @property
    def changes_root(self) -> str:
        """Where rows are kept that changed since the mart was rebuilt; they go when that mart goes."""
        return f"{self.layer_root('mart')}/changes"

    def changes_build(self) -> str:
        return current_build(self.spark, self.changes_root)

    def change_name(self, layer: str, name: str) -> str:
        """The changed rows of a table are named after the build that they change."""
        return f"{self.layer_root(layer).rsplit('/', 1)[-1]}/{name}"

    def changed_rows(self, layer: str, name: str) -> DataFrame | None:
        """Rows added to a stored table or altered since its last rebuild, if any."""
        if name not in CHANGE_KEYS:
            return None
        root, changed = self.changes_build(), self.change_name(layer, name)
        fs, path = file_system(self.spark, table_path(root, changed))
        return read_table(self.spark, root, changed) if fs.exists(path) else None

    def stored_tables(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """Several tables of a layer, all from the same build, with the rows that changed since."""
        root, tables = self.layer_root(layer), {}
        for name in names:
            tables[name], changed = read_table(self.spark, root, name), self.changed_rows(layer, name)
            if changed is not None:
                tables[name] = matching_rows(tables[name], changed, CHANGE_KEYS[name], found=False).unionByName(changed)
        return tables

    def stored_clean(self, name: str) -> DataFrame:
        return self.stored_tables("clean", [name])[name]

    def mart_builders(self, root: str, *, with_courses: bool = False) -> list[dict[str, Callable[[], DataFrame]]]:
        """How each mart table is built, in groups that need the tables of earlier groups in ``root``."""
        tables, built = self.stored_tables("clean", RAW_TABLES), lambda name: read_table(self.spark, root, name)
        dimensions = {
            "dim_student_enrollment": lambda: mart.dim_student_enrollment(tables["student_info"], tables["student_registration"]),
            "dim_assessment": lambda: mart.dim_assessment(tables["assessments"]),
            "dim_site": lambda: mart.dim_site(tables["vle"]),
        }
        if with_courses:
            dimensions["dim_course"] = lambda: mart.dim_course(tables["courses"])
        facts = {
            "fact_assessment": lambda: mart.fact_assessment(tables["student_assessment"], built("dim_assessment"), built("dim_student_enrollment")),
            "fact_activity": lambda: mart.fact_activity(tables["student_vle"], built("dim_student_enrollment"), built("dim_site")),
        }
        return [dimensions, facts]

    def refresh_mart(self, *, with_courses: bool = False) -> DataFrame:
        """Write the five mart tables, dimensions first, and return their row counts.

        ``with_courses`` adds the course dimension as a sixth table. The tables
        of a group are built and written side by side; each build runs its own
        Spark jobs, and the copies it makes on the way are deleted.
        """
        with next_build(self.spark, f"{self.warehouse}/mart") as root, scratch(self.spark):
            for builders in self.mart_builders(root, with_courses=with_courses):
                build_and_write(builders, root)
        names = [*MART_TABLES, *(["dim_course"] if with_courses else [])]
        counts = [
            table.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count")
            for name, table in self.stored_tables("mart", names).items()
        ]
        return analytics.union_all(counts)

    def stored_mart(self, name: str) -> DataFrame:
        return self.stored_tables("mart", [name])[name]

    def write_analytics(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace the analytics tables and return them as stored."""
        with next_build(self.spark, f"{self.warehouse}/analytics") as root:
            replace_tables(tables, root)
        return self.stored_tables("analytics", tables)
