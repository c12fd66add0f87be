"""Register change feeds applied as set-at-a-time Spark jobs.

A change is ``(change_id, register, action, doc_id, received_at, payload)``.
Changes apply per document in ``change_id`` order. For incidents, requests
and rules no change ever removes a document (deletes are soft), so whether a
document exists when a change arrives is "stored, or an earlier accepted
create", and the final state of a document is its last full replacement
(create or update) followed by any later soft delete. Both come from
aggregations grouped by document (``min``/``max_by``, combined map-side), so
no document's history is ever gathered in one place.

Users also carry a responsibility list edited by position; those edits are
folded in blocks that several tasks share (``list_edits``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from cuadra.functions.dates import parse_iso_date, parse_iso_timestamp
from cuadra.operators.list_edits import edit_lists, in_blocks
from cuadra.sources import registers as reg
from cuadra.sources.schemas import (INCIDENT_MODEL, REQUEST_MODEL, RESPONSIBILITY, RULE_MODEL,
                                    USER_MODEL, VALORES)
from cuadra.sources.sinks import written

CHANGE_COLUMNS = ["change_id", "register", "action", "doc_id", "received_at", "payload"]


def _strings(*names: str) -> list:
    return [(n, StringType()) for n in names]


def _schema(fields) -> StructType:
    s = StructType()
    for name, dtype in fields:
        s = s.add(name, dtype, True)
    return s


# Payload fields each register's model accepts (anything else is dropped).
INCIDENT_PAYLOAD = _schema(_strings("id_bitacora", "poliza_id_nk", "id_pedimento_ref", "fec_deteccion",
                                    "fec_actualizacion", "status", "usuario_atencion", "severidad",
                                    "linea_negocio", "ramo", "sub_ramo", "cve_producto",
                                    "fase_proceso", "descripcion_error")
                           + [("valores", VALORES), ("tags_config", ArrayType(StringType())),
                              ("activo", INCIDENT_MODEL["activo"].dataType)])
REQUEST_PAYLOAD = _schema(_strings("id_pedimento", "id_pedimento_padre", "titulo", "id_responsable",
                                   "status", "fec_inicio", "fec_fin", "fec_escala", "linea_negocio",
                                   "ramo", "subramo", "cve_producto")
                          + [("usuarios_involucrados", ArrayType(StringType())),
                             ("tags_pedimento", ArrayType(StringType())),
                             ("activo", REQUEST_MODEL["activo"].dataType)])
RULE_PAYLOAD = _schema(_strings("id_incidencia", "nombre_funcion", "descripcion", "severidad",
                                "linea_producto", "ramo", "subramo", "cve_producto", "tags_config",
                                "status") + [("activo", RULE_MODEL["activo"].dataType)])
USER_PAYLOAD = _schema(_strings("id_usuario", "nombre_completo", "correo_electronico", "id_reporta_a",
                                "rol_jerarquico", "tags", "status")
                       + [("responsabilidades", ArrayType(RESPONSIBILITY)),
                          ("activo", USER_MODEL["activo"].dataType)])
RESPONSIBILITY_PAYLOAD = RESPONSIBILITY
INDEX_PAYLOAD = _schema([("index", StringType())])


def feed(changes: DataFrame, register: str | None = None) -> DataFrame:
    """Changes of one register with parse results and resend flags.

    ``_keys``: top-level payload field names (null when the payload is not
    a JSON object). ``_resent``: an earlier row is equal in every column but
    ``change_id``.
    """
    df = changes if register is None else changes.filter(F.col("register") == register)
    same = Window.partitionBy("register", "action", "doc_id", "received_at", "payload")
    return (df.withColumn("_keys", F.json_object_keys("payload"))
            .withColumn("_resent", F.col("change_id") > F.min("change_id").over(same)))


# ---------------------------------------------------------- keyed registers

@dataclass
class KeyedRegister:
    """How one register's changes build records."""
    name: str
    key: str
    model: StructType
    payload: StructType
    create: str
    update: str
    delete: str
    required: list[str]
    time_field: str
    build: Callable[[Column, Column, Column], dict]   # (payload, received_at, is_create) -> fields
    on_delete: dict = field(default_factory=dict)     # field -> value set by a soft delete
    extra_refusal: Callable[[DataFrame], Column] | None = None


def _incident_record(p: Column, at: Column, is_create: Column) -> dict:
    detected = parse_iso_timestamp(p["fec_deteccion"])
    return {
        "poliza_id_nk": p["poliza_id_nk"], "id_pedimento_ref": p["id_pedimento_ref"],
        "fec_deteccion": F.when(is_create, F.coalesce(detected, at)).otherwise(detected),
        "fec_actualizacion": at,
        "status": F.coalesce(p["status"], F.lit(reg.INCIDENT_DEFAULT_STATUS)),
        "usuario_atencion": p["usuario_atencion"], "severidad": p["severidad"],
        "linea_negocio": p["linea_negocio"], "ramo": p["ramo"], "sub_ramo": p["sub_ramo"],
        "cve_producto": p["cve_producto"],
        "fase_proceso": F.coalesce(p["fase_proceso"], F.lit(reg.INCIDENT_DEFAULT_PHASE)),
        "descripcion_error": p["descripcion_error"], "valores": p["valores"],
        "tags_config": F.coalesce(p["tags_config"], reg.empty_string_array()),
        "activo": F.coalesce(p["activo"], F.lit(True)),
    }


def _request_record(p: Column, at: Column, is_create: Column) -> dict:
    blank = F.lit("")
    return {
        "id_pedimento_padre": F.coalesce(p["id_pedimento_padre"], blank), "titulo": p["titulo"],
        "id_responsable": F.coalesce(p["id_responsable"], blank),
        "usuarios_involucrados": F.coalesce(p["usuarios_involucrados"], reg.empty_string_array()),
        "status": F.coalesce(p["status"], F.lit(reg.REQUEST_DEFAULT_STATUS)),
        "fec_inicio": parse_iso_date(p["fec_inicio"]), "fec_fin": parse_iso_date(p["fec_fin"]),
        "fec_escala": parse_iso_date(p["fec_escala"]),
        "linea_negocio": F.coalesce(p["linea_negocio"], blank), "ramo": F.coalesce(p["ramo"], blank),
        "subramo": F.coalesce(p["subramo"], blank), "cve_producto": F.coalesce(p["cve_producto"], blank),
        "tags_pedimento": F.coalesce(p["tags_pedimento"], reg.empty_string_array()),
        "activo": F.coalesce(p["activo"], F.lit(True)), "fec_status": at,
    }


def _rule_record(p: Column, at: Column, is_create: Column) -> dict:
    activo = F.when(is_create, F.lit(True)).otherwise(F.coalesce(p["activo"], F.lit(True)))
    return {
        "nombre_funcion": p["nombre_funcion"], "descripcion": p["descripcion"],
        "severidad": p["severidad"], "linea_producto": p["linea_producto"], "ramo": p["ramo"],
        "subramo": p["subramo"], "cve_producto": p["cve_producto"], "tags_config": p["tags_config"],
        "status": F.when(activo, F.lit("ACTIVO")).otherwise(F.lit("INACTIVO")),
        "activo": activo, "fec_status": at,
    }


def _rule_tags_not_text(df: DataFrame) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("payload"), "$.tags_config", "variant"))
    return F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))


INCIDENTS = KeyedRegister(
    "incidencias", "id_bitacora", INCIDENT_MODEL, INCIDENT_PAYLOAD, "CREATE", "UPDATE", "CLOSE",
    ["poliza_id_nk", "severidad", "descripcion_error", "valores"], "fec_actualizacion",
    _incident_record, {"activo": False, "status": "CERRADA-MANUAL"})
REQUESTS = KeyedRegister(
    "pedimentos", "id_pedimento", REQUEST_MODEL, REQUEST_PAYLOAD, "CREATE", "UPDATE", "DELETE",
    ["titulo"], "fec_status", _request_record, {"activo": False, "status": "CANCELADO"})
RULES = KeyedRegister(
    "reglas", "id_incidencia", RULE_MODEL, RULE_PAYLOAD, "CREATE", "UPDATE", "DELETE",
    ["nombre_funcion", "severidad"], "fec_status", _rule_record,
    {"activo": False, "status": "INACTIVO"}, _rule_tags_not_text)


def decide_keyed(spec: KeyedRegister, stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change of the register with ``reason`` (null when applied)."""
    ch = feed(changes, spec.name).withColumn("_p", F.from_json("payload", spec.payload))
    parsed = F.col("_keys").isNotNull() & F.col("_p").isNotNull()
    required = F.lit(True)
    for f in spec.required:
        required = required & F.col("_p")[f].isNotNull()
    extra = spec.extra_refusal(ch) if spec.extra_refusal else F.lit(False)
    ch = ch.withColumn("_ok", parsed & required & ~extra)
    keys = stored.select(F.col(spec.key).alias("doc_id")).distinct().withColumn("_stored", F.lit(True))
    ch = ch.join(keys, "doc_id", "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    creates = (ch.filter((F.col("action") == spec.create) & F.col("doc_id").isNotNull()
                         & ~F.col("_resent") & F.col("_ok") & ~F.col("_stored"))
               .groupBy("doc_id").agg(F.min("change_id").alias("_first_create")))
    ch = ch.join(creates, "doc_id", "left")
    exists_before = F.col("_stored") | F.coalesce(F.col("_first_create") < F.col("change_id"), F.lit(False))
    action = F.col("action")
    reason = (F.when(F.col("doc_id").isNull(), "null_doc_id")
              .when(F.col("_resent"), "resent")
              .when(~action.isin(spec.create, spec.update, spec.delete), "unknown_action")
              .when(~parsed, "unparseable_payload")
              .when((action == spec.create) & exists_before, "duplicate_key")
              .when(action.isin(spec.update, spec.delete) & ~exists_before, "unknown_key")
              .when(action.isin(spec.create, spec.update) & ~required, "missing_required")
              .when(action.isin(spec.create, spec.update) & extra, "bad_field_type"))
    return ch.withColumn("reason", reason)


def release(out: dict) -> None:
    """Drop the cached intermediates of an ``apply_*`` result."""
    for df in out.get("cached", []):
        df.unpersist()


def apply_keyed(spec: KeyedRegister, stored: DataFrame, changes: DataFrame,
                cache: bool = False, preserve: tuple[str, ...] = ()) -> dict:
    """New snapshot of a keyed register, refusals, and per-document stats
    (last applied change and number of applied changes).

    An update overwrites every non-key field, except the fields listed in
    ``preserve`` (empty by default), which keep the value the document had
    when it was stored or created. With ``cache`` the decided changes are
    kept (memory, spilling to disk) so writing the three outputs decides
    the feed once; ``release`` frees them."""
    decided = decide_keyed(spec, stored, changes)
    if cache:
        decided = decided.persist()
    applied = decided.filter(F.col("reason").isNull())
    fields = [f.name for f in spec.model.fields if f.name != spec.key]
    is_create = F.col("action") == spec.create
    built = spec.build(F.col("_p"), F.col("received_at"), is_create)
    record = F.struct(*[built[f].cast(spec.model[f].dataType).alias(f) for f in fields])
    replacing = F.col("action").isin(spec.create, spec.update)
    per_doc = applied.groupBy("doc_id").agg(
        F.max_by(F.when(replacing, record), F.when(replacing, F.col("change_id"))).alias("_rep"),
        F.max(F.when(replacing, F.col("change_id"))).alias("_rep_id"),
        F.max_by(F.when(is_create, record), F.when(is_create, F.col("change_id"))).alias("_created"),
        F.max(F.when(F.col("action") == spec.delete, F.col("change_id"))).alias("_del_id"),
        F.max_by("received_at", "change_id").alias("_last_at"),
        F.max("change_id").alias("last_change_id"),
        F.count(F.lit(1)).alias("applied"))
    if cache:
        per_doc = per_doc.persist()
    cur = stored.select(F.col(spec.key).alias("doc_id"),
                        F.struct(*[F.col(f) for f in fields]).alias("_cur"))
    j = cur.join(per_doc, "doc_id", "full")
    deleted = F.coalesce(F.col("_del_id") > F.coalesce(F.col("_rep_id"), F.lit(-1)), F.lit(False))
    out_cols = [F.col("doc_id").alias(spec.key)]
    for f in fields:
        base = F.when(F.col("_rep_id").isNotNull(), F.col("_rep")[f]).otherwise(F.col("_cur")[f])
        if f in preserve:
            base = (F.when(F.col("_created").isNotNull(), F.col("_created")[f])
                    .otherwise(F.col("_cur")[f]))
        if f in spec.on_delete:
            base = F.when(deleted, F.lit(spec.on_delete[f])).otherwise(base)
        if f == spec.time_field:
            base = F.when(F.col("_last_at").isNotNull(), F.col("_last_at")).otherwise(base)
        out_cols.append(base.cast(spec.model[f].dataType).alias(f))
    snapshot = j.select(*out_cols)
    stats = per_doc.select(F.lit(spec.name).alias("registro"), "doc_id", "last_change_id",
                           F.col("applied").cast("long"))
    refusals = decided.filter(F.col("reason").isNotNull()).select(
        "change_id", F.col("register").alias("registro"), "doc_id", "action", "reason")
    return {"snapshot": snapshot, "refusals": refusals, "stats": stats,
            "cached": [decided, per_doc] if cache else []}


# --------------------------------------------------------------------- users

USER_FIELDS = [f.name for f in USER_MODEL.fields if f.name != "id_usuario"]
FROM_STORED = -1   # stands for "no replacement yet" where a change_id is expected


def _user_row_from_payload(p: Column, at: Column) -> Column:
    blank = F.lit("")
    return F.struct(
        p["nombre_completo"].alias("nombre_completo"),
        F.coalesce(p["correo_electronico"], blank).alias("correo_electronico"),
        F.coalesce(p["id_reporta_a"], blank).alias("id_reporta_a"),
        F.coalesce(p["rol_jerarquico"], F.lit(reg.USER_DEFAULT_ROLE)).alias("rol_jerarquico"),
        reg.conform_responsibilities(p["responsabilidades"]).alias("responsabilidades"),
        F.coalesce(p["tags"], blank).alias("tags"),
        F.coalesce(p["activo"], F.lit(True)).alias("activo"),
        F.coalesce(p["status"], F.lit(reg.USER_DEFAULT_STATUS)).alias("status"),
        at.alias("fec_status"))


def _removed_index() -> Column:
    """The position that a removal names; null where it can't be one."""
    text = F.get_json_object("payload", "$.index")
    return F.when(text.rlike(r"^-?[0-9]{1,9}$") & (text.cast("int") >= 0), text.cast("int"))


def _list_edit() -> list[Column]:
    """An addition or removal of a responsibility as the edit of a list."""
    added = reg.conform_responsibility(F.from_json("payload", RESPONSIBILITY_PAYLOAD))
    return [F.when(F.col("action") == "REMOVE_RESP", _removed_index()).alias("index"),
            F.when(F.col("action") == "ADD_RESP", added).alias("item")]


def _since_replacement(steps: DataFrame) -> DataFrame:
    """Add ``since``: the change_id of the user's last full replacement up to each
    step. Each block finds its own; only one row per block is compared beyond it."""
    own = F.when(F.col("replaces"), F.col("edit_id"))
    here = Window.partitionBy("doc_id", "block").orderBy("edit_id")
    earlier = Window.partitionBy("doc_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (steps.groupBy("doc_id", "block").agg(F.max(own).alias("_last"))
              .select("doc_id", "block", F.max("_last").over(earlier).alias("_before")))
    return (steps.withColumn("_here", F.max(own).over(here)).join(before, ["doc_id", "block"])
            .withColumn("since", F.coalesce("_here", "_before", F.lit(FROM_STORED))).drop("_here", "_before"))


def decide_users(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change of the user register with ``reason`` (null when applied, but for
    removals past the end of a list, which only the list's edits can tell), and what
    it does: ``row`` of a full replacement, ``index`` and ``item`` of a list's edit."""
    ch = feed(changes, "usuarios").withColumn("_p", F.from_json("payload", USER_PAYLOAD))
    action, named = F.col("action"), F.col("_p")["nombre_completo"].isNotNull()
    early = (F.when(F.col("doc_id").isNull(), "null_doc_id").when(F.col("_resent"), "resent")
             .when(F.col("_keys").isNull(), "unparseable_payload"))
    created = (ch.filter(early.isNull() & (action == "UPSERT") & named)
               .groupBy("doc_id").agg(F.min("change_id").alias("_created")))
    keys = stored.select(F.col("id_usuario").alias("doc_id"), F.lit(True).alias("_stored"))
    ch = ch.join(keys, "doc_id", "left").join(created, "doc_id", "left")
    known = F.coalesce(F.col("_stored"), F.col("_created") < F.col("change_id"), F.lit(False))
    reason = F.coalesce(
        early,
        F.when(~action.isin("UPSERT", "UPDATE", "DELETE", "ADD_RESP", "REMOVE_RESP"), "unknown_action")
        .when((action != "UPSERT") & ~known, "unknown_key")
        .when(action.isin("UPSERT", "UPDATE") & ~named, "missing_required")
        .when((action == "REMOVE_RESP") & _removed_index().isNull(), "bad_index"))
    row = _user_row_from_payload(F.col("_p"), F.col("received_at"))
    return ch.select("change_id", "register", "doc_id", "action", "received_at", reason.alias("reason"),
                     F.when(action.isin("UPSERT", "UPDATE"), row).alias("row"), *_list_edit())


def apply_users(stored: DataFrame, changes: DataFrame, cache: bool = False) -> dict:
    """New user register: upserts, updates, soft deletes and responsibility
    edits in change order per user; resends ignored. ``cache`` as in
    ``apply_keyed``.

    A full replacement starts a list of responsibilities of its own, and the edits
    of each list are folded in blocks, so no task holds a user's whole history."""
    first = written(decide_users(stored, changes), "user_changes")
    ok, replaces = F.col("reason").isNull(), F.col("row").isNotNull()
    steps = first.filter(ok & (F.col("action") != "DELETE")).select(
        "doc_id", F.col("change_id").alias("edit_id"), replaces.alias("replaces"), "index", "item")
    steps = _since_replacement(in_blocks(steps, ["doc_id", "edit_id"]))
    lists = stored.select(F.col("id_usuario").alias("doc_id"), F.lit(FROM_STORED).cast("long").alias("since"),
                          F.col("responsabilidades").alias("items"))
    lists = lists.unionByName(first.filter(ok & replaces).select(
        "doc_id", F.col("change_id").alias("since"), F.col("row.responsabilidades").alias("items")))
    edited, past_end = edit_lists(lists, steps.filter(~F.col("replaces")), ["doc_id", "since"])

    past_end = past_end.select("doc_id", F.col("edit_id").alias("change_id"), F.lit("bad_index").alias("_past_end"))
    decided = first.join(past_end, ["doc_id", "change_id"], "left").withColumn("reason", F.coalesce("reason", "_past_end"))
    if cache:
        decided = decided.persist()
    per_doc = decided.filter(F.col("reason").isNull()).groupBy("doc_id").agg(
        F.max_by("row", F.when(replaces, F.col("change_id"))).alias("_rep"),
        F.coalesce(F.max(F.when(replaces, F.col("change_id"))), F.lit(FROM_STORED)).alias("since"),
        F.max(F.when(F.col("action") == "DELETE", F.col("change_id"))).alias("_del_id"),
        F.max_by("received_at", "change_id").alias("_last_at"),
        F.max("change_id").alias("last_change_id"), F.count(F.lit(1)).alias("applied"))
    if cache:
        per_doc = per_doc.persist()
    cur = stored.select(F.col("id_usuario").alias("doc_id"), F.struct(*USER_FIELDS).alias("_cur"))
    j = cur.join(per_doc.join(edited, ["doc_id", "since"], "left"), "doc_id", "full")
    base = {f: F.when(F.col("_rep").isNotNull(), F.col("_rep")[f]).otherwise(F.col("_cur")[f]) for f in USER_FIELDS}
    base["responsabilidades"] = F.coalesce("items", base["responsabilidades"])
    base["activo"] = F.when(F.col("_del_id") > F.col("since"), F.lit(False)).otherwise(base["activo"])
    base["fec_status"] = F.when(F.col("last_change_id").isNotNull(), F.col("_last_at")).otherwise(base["fec_status"])
    snapshot = j.select(F.col("doc_id").alias("id_usuario"), *[base[f].alias(f) for f in USER_FIELDS])
    refusals = decided.filter(F.col("reason").isNotNull()).select(
        "change_id", F.col("register").alias("registro"), "doc_id", "action", "reason")
    stats = per_doc.select(F.lit("usuarios").alias("registro"), "doc_id", "last_change_id",
                           F.col("applied").cast("long").alias("applied"))
    return {"snapshot": snapshot, "refusals": refusals, "stats": stats,
            "cached": [decided, per_doc] if cache else []}


def edit_responsibilities(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Final responsibility lists of users with additions or removals (no
    other change considered; bad payloads and out-of-range indexes skipped)."""
    lists = users.select(F.col("id_usuario").alias("doc_id"), F.col("responsabilidades").alias("items"))
    ch = (changes.filter((F.col("register") == "usuarios") & F.col("action").isin("ADD_RESP", "REMOVE_RESP"))
          .join(lists, "doc_id", "left_semi"))
    usable = F.json_object_keys("payload").isNotNull() & ((F.col("action") == "ADD_RESP") | _removed_index().isNotNull())
    edits = ch.filter(usable).select("doc_id", F.col("change_id").alias("edit_id"), *_list_edit())
    edited, _ = edit_lists(lists, in_blocks(edits, ["doc_id", "edit_id"]), ["doc_id"])
    return (lists.join(ch, "doc_id", "left_semi").join(edited.withColumnRenamed("items", "edited"), "doc_id", "left")
            .select(F.col("doc_id").alias("id_usuario"), F.coalesce("edited", "items").alias("responsabilidades")))


# ----------------------------------------------------- per-change decisions

REGISTER_TABLES = {"incidencias": "incidents", "pedimentos": "work_requests",
                   "reglas": "quality_rules", "usuarios": "gov_users"}
CLOSING_STATUS = {"incidencias": "CERRADA-MANUAL", "pedimentos": "CANCELADO", "reglas": "INACTIVO"}


def stored_keys(raws: dict[str, DataFrame], registers=None) -> DataFrame:
    parts = [df.select(F.lit(r).alias("register"), "doc_id") for r, df in raws.items()
             if registers is None or r in registers]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().withColumn("_stored", F.lit(True))


def insert_if_absent(raws: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Each create against incidents, requests or rules: accepted, or a
    duplicate key (stored, or an earlier create of the same id)."""
    regs = ["incidencias", "pedimentos", "reglas"]
    ch = changes.filter((F.col("action") == "CREATE") & F.col("register").isin(regs)
                        & F.col("doc_id").isNotNull())
    first = ch.groupBy("register", "doc_id").agg(F.min("change_id").alias("_first"))
    j = (ch.join(stored_keys(raws, regs), ["register", "doc_id"], "left")
         .join(first, ["register", "doc_id"]))
    dup = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("change_id") > F.col("_first"))
    return j.select("change_id", F.col("register").alias("registro"), "doc_id",
                    F.when(dup, "duplicate_key").otherwise("accepted").alias("outcome"))


def update_by_key(raws: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Each update: applied to a stored document or an unknown key, with
    the number of top-level payload fields of applied ones."""
    ch = changes.filter((F.col("action") == "UPDATE") & F.col("doc_id").isNotNull())
    j = ch.join(stored_keys(raws), ["register", "doc_id"], "left")
    known = F.coalesce(F.col("_stored"), F.lit(False))
    return j.select("change_id", F.col("register").alias("registro"), "doc_id",
                    F.when(known, "applied").otherwise("unknown_key").alias("outcome"),
                    F.when(known & F.json_object_keys("payload").isNotNull(),
                           F.size(F.json_object_keys("payload"))).cast("int").alias("campos"))


def soft_delete(raws: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Close and delete requests as soft deletes, one row per document."""
    ch = changes.filter(F.col("action").isin("CLOSE", "DELETE") & F.col("doc_id").isNotNull())
    per_doc = ch.groupBy("register", "doc_id").agg(F.max("received_at").alias("fecha"))
    user_status = raws["usuarios"].select(F.lit("usuarios").alias("register"), "doc_id",
                                          F.col("status").alias("_user_status"))
    j = (per_doc.join(stored_keys(raws), ["register", "doc_id"], "left_semi")
         .join(user_status, ["register", "doc_id"], "left"))
    status = F.col("_user_status")
    for register, closing in CLOSING_STATUS.items():
        status = F.when(F.col("register") == register, F.lit(closing)).otherwise(status)
    return j.select(F.col("register").alias("registro"), "doc_id", F.lit(False).alias("activo"),
                    status.alias("status"), "fecha")


def replace_upsert(users_raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Users created or wholly replaced by upserts (latest per id wins)."""
    p = F.from_json("payload", USER_PAYLOAD)
    ch = (changes.filter((F.col("register") == "usuarios") & (F.col("action") == "UPSERT")
                         & F.col("doc_id").isNotNull() & F.json_object_keys("payload").isNotNull())
          .withColumn("_p", p).filter(F.col("_p.nombre_completo").isNotNull()))
    winners = ch.groupBy("doc_id").agg(F.max_by(F.struct(
        F.col("_p.nombre_completo").alias("nombre_completo"),
        F.coalesce(F.col("_p.rol_jerarquico"), F.lit(reg.USER_DEFAULT_ROLE)).alias("rol_jerarquico"),
        F.col("received_at").alias("fec_status")), F.col("change_id")).alias("_w"))
    stored = users_raw.select("doc_id", F.struct("nombre_completo", "rol_jerarquico", "fec_status")
                              .alias("_s"))
    j = stored.join(winners, "doc_id", "full")
    origen = (F.when(F.col("_w").isNull(), "stored").when(F.col("_s").isNotNull(), "replaced")
              .otherwise("created"))
    pick = F.when(F.col("_w").isNotNull(), F.col("_w")).otherwise(F.col("_s"))
    return j.select(F.col("doc_id").alias("id_usuario"), origen.alias("origen"),
                    pick["nombre_completo"].alias("nombre_completo"),
                    pick["rol_jerarquico"].alias("rol_jerarquico"), pick["fec_status"].alias("fec_status"))


def status_change_stamp(incidents_raw: DataFrame, changes: DataFrame) -> DataFrame:
    """For each incident update: did the status really change, and the
    status time it leads to."""
    ch = changes.filter((F.col("register") == "incidencias") & (F.col("action") == "UPDATE")
                        & F.col("doc_id").isNotNull() & F.json_object_keys("payload").isNotNull())
    stored = incidents_raw.select("doc_id", F.col("status").alias("old_status"),
                                  parse_iso_timestamp("fec_actualizacion").alias("_stored_at"))
    j = ch.join(stored, "doc_id")
    new_status = F.coalesce(F.get_json_object("payload", "$.status"), F.lit(reg.INCIDENT_DEFAULT_STATUS))
    changed = ~new_status.eqNullSafe(F.col("old_status"))
    return j.select("change_id", F.col("doc_id").alias("id_bitacora"), "old_status",
                    new_status.alias("new_status"), changed.alias("changed"),
                    F.when(changed, F.col("received_at")).otherwise(F.col("_stored_at")).alias("fec_status"))
