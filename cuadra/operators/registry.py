"""Register housekeeping: comment threads, tags, ids and folios, user form
checks and links that point nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.dates import ts_literal, wall_text
from cuadra.functions.formatting import folio
from cuadra.functions.ranking import position_within_groups
from cuadra.functions.text import is_blank, split_tags

# Request ids that count for folio numbering: PED-<four-digit year>-<digits>.
FOLIO_PATTERN = r"^PED-([0-9]{4})-([0-9]+)\z"
# User form rules: id characters, and an e-mail of the form text@text.text.
USER_ID_PATTERN = r"^[A-Za-z0-9._@-]+\z"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def comment_thread(comments: DataFrame) -> DataFrame:
    """Each request's comments oldest first (null times last, then id) with
    their 1-based place and the thread size. Skew-safe: a hot request's
    thread is split across tasks by the global sort."""
    keyed = comments.select("id_pedimento", "id_comentario", "fec_hora")
    ranked = position_within_groups(
        keyed, ["id_pedimento"], [F.col("fec_hora").asc_nulls_last(), F.col("id_comentario").asc()],
        "posicion", size_name="n_comentarios")
    return ranked.select("id_pedimento", "id_comentario", "fec_hora", "posicion",
                         F.col("n_comentarios").cast("long"))


def comment_append(comments: DataFrame, as_of) -> DataFrame:
    """Submitted comments without blank text; a missing server time (a new
    submission) is stamped with ``as_of``. Deterministic, so a rerun gives
    the same rows."""
    return comments.filter(~is_blank("texto")).select(
        "id_comentario", "id_pedimento", "id_usuario_emisor", "texto",
        F.coalesce("fec_hora", ts_literal(as_of)).alias("fec_hora"))


def tag_normalize(rules: DataFrame, users: DataFrame) -> DataFrame:
    """Comma tag text of rules and users as clean lists and back."""
    def part(df: DataFrame, origen: str, col: str) -> DataFrame:
        tags = split_tags(col)
        return df.select(F.lit(origen).alias("origen"), "doc_id", tags.alias("tags"),
                         F.array_join(tags, ", ").alias("tags_text"))
    return part(rules, "quality_rules", "tags_config").unionByName(part(users, "gov_users", "tags"))


def responsibility_summary(users: DataFrame) -> DataFrame:
    """First responsibility's branch plus ``+N`` for the rest (conformed)."""
    n = F.size("responsabilidades")
    first = F.try_element_at("responsabilidades", F.lit(1))["ramo"]
    resumen = (F.when(n == 0, "Sin asignar")
               .when(n > 1, F.concat(F.coalesce(first, F.lit("")), F.lit(" +"), (n - 1).cast("string")))
               .otherwise(F.coalesce(first, F.lit(""))))
    return users.select("id_usuario", n.cast("int").alias("n"), resumen.alias("resumen"))


def validate_users(users: DataFrame) -> DataFrame:
    """User form checks, codes in a fixed order; only users with a code."""
    resp = F.col("responsabilidades")
    email = F.col("correo_electronico")
    codes = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("doc_id").rlike(USER_ID_PATTERN), F.lit(False)), F.lit("bad_id")),
        F.when(is_blank("nombre_completo"), F.lit("no_name")),
        F.when(email.isNotNull() & (email != "") & ~email.rlike(EMAIL_PATTERN), F.lit("bad_email")),
        F.when(resp.isNull() | (F.size(resp) == 0), F.lit("no_responsibility")),
        F.when(F.coalesce(F.exists(resp, lambda r: is_blank(r["linea_negocio"]) | is_blank(r["ramo"])),
                          F.lit(False)), F.lit("incomplete_responsibility"))))
    return (users.select(F.col("doc_id").alias("id_usuario"), codes.alias("errors"))
            .filter(F.size("errors") > 0))


def dangling_references(incidents: DataFrame, requests: DataFrame, comments: DataFrame,
                        users: DataFrame) -> DataFrame:
    """Stored links between registers that name no document.

    The distinct referenced values are checked against the target ids first
    (a small set even when one request or user is hot), and only the values
    found missing are joined back to the links; AQE broadcasts that set when
    its measured size is small.
    """
    def links(df: DataFrame, origen: str, id_col: str, campo: str, value, target: str) -> DataFrame:
        return df.select(F.lit(origen).alias("origen"), F.col(id_col).alias("id_origen"),
                         F.lit(campo).alias("campo"), value.alias("valor"),
                         F.lit(target).alias("_target"))

    all_links = (
        links(incidents, "incidents", "doc_id", "id_pedimento_ref", F.col("id_pedimento_ref"), "req")
        .unionByName(links(comments, "request_comments", "id_comentario", "id_pedimento",
                           F.col("id_pedimento"), "req"))
        .unionByName(links(requests, "work_requests", "doc_id", "id_responsable",
                           F.col("id_responsable"), "user"))
        .unionByName(links(requests, "work_requests", "doc_id", "usuarios_involucrados",
                           F.explode_outer("usuarios_involucrados"), "user"))
        .unionByName(links(incidents, "incidents", "doc_id", "usuario_atencion",
                           F.col("usuario_atencion"), "user"))
        .unionByName(links(users, "gov_users", "doc_id", "id_reporta_a", F.col("id_reporta_a"), "user"))
    ).filter(F.col("valor").isNotNull() & (F.col("valor") != ""))
    targets = (requests.select(F.lit("req").alias("_target"), F.col("doc_id").alias("valor"))
               .unionByName(users.select(F.lit("user").alias("_target"), F.col("doc_id").alias("valor"))))
    values = all_links.select("_target", "valor").distinct()
    missing = values.join(targets, ["_target", "valor"], "left_anti")
    return (all_links.join(missing, ["_target", "valor"], "left_semi")
            .select("origen", "id_origen", "campo", "valor").distinct())


def folio_numbers(requests: DataFrame) -> DataFrame:
    """(year, number) of every request id that counts for numbering."""
    return requests.filter(F.col("doc_id").rlike(FOLIO_PATTERN)).select(
        F.regexp_extract("doc_id", FOLIO_PATTERN, 1).cast("int").alias("anio"),
        F.regexp_extract("doc_id", FOLIO_PATTERN, 2).try_cast("long").alias("seq"))


def next_folio(requests: DataFrame, years) -> DataFrame:
    """Per year: the highest numeric suffix and the next id (at least three
    digits, never cut)."""
    spark = requests.sparkSession
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("anio"))
    maxima = folio_numbers(requests).groupBy("anio").agg(F.max("seq").alias("max_seq"))
    j = wanted.join(maxima, "anio", "left").select(
        "anio", F.coalesce("max_seq", F.lit(0)).cast("long").alias("max_seq"))
    return j.withColumn("nuevo_id", folio(F.col("anio"), F.col("max_seq") + 1))


def assign_folios(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Consecutive folios per year for new-request changes, continuing from
    each year's highest existing number, in change_id order."""
    new = (changes.filter((F.col("register") == "pedimentos") & (F.col("action") == "CREATE"))
           .select("change_id", F.year("received_at").alias("anio")))
    ranked = position_within_groups(new, ["anio"], [F.col("change_id").asc()], "_k")
    maxima = folio_numbers(requests).groupBy("anio").agg(F.max("seq").alias("max_seq"))
    j = ranked.join(maxima, "anio", "left")
    number = F.coalesce("max_seq", F.lit(0)) + F.col("_k")
    return j.select("change_id", F.col("anio").cast("int"), folio(F.col("anio"), number).alias("folio"))


def time_stamped_ids(changes: DataFrame) -> DataFrame:
    """Supplied ids kept; missing ones built from the arrival time."""
    at = F.col("received_at")
    built = (F.when(F.col("register") == "incidencias",
                    F.concat(F.lit("INC-"), wall_text(at, "yyMMddHHmmss")))
             .when(F.col("register") == "pedimentos",
                   F.concat(F.lit("PED-"), wall_text(at, "yyyy"), F.lit("-"),
                            wall_text(at, "HHmmss")))
             .otherwise(F.concat(F.lit("ID-"), wall_text(at, "yyyyMMddHHmmss"))))
    return changes.select(
        "change_id", F.concat(F.lit("cifras_"), wall_text(at, "yyyyMMdd_HHmmss")).alias("run_id"),
        F.when(is_blank("doc_id"), built).otherwise(F.col("doc_id")).alias("new_id"))
