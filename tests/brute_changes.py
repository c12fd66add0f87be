"""Plain-Python fold of the register change feed, one change at a time in
change_id order, used as the brute-force check of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO_TS = re.compile(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$")
ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_ts(s):
    if not isinstance(s, str) or not ISO_TS.match(s):
        return None
    s = s[:-1] if s.endswith("Z") else s
    try:
        if "T" not in s:
            return dt.datetime.fromisoformat(s + "T00:00:00")
        head, _, frac = s.partition(".")
        base = dt.datetime.fromisoformat(head)
        return base.replace(microsecond=int((frac + "000000")[:6])) if frac else base
    except ValueError:
        return None


def parse_date(s):
    if not isinstance(s, str) or not ISO_DATE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_list(v):
    return [as_text(x) for x in v] if isinstance(v, list) else None


def load(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def changes_of(base, register):
    rows = sorted((r for r in load(base, "register_changes") if r["register"] == register),
                  key=lambda r: r["change_id"])
    seen, out = set(), []
    for r in rows:
        key = (r["register"], r["action"], r["doc_id"], r["received_at"], r["payload"])
        out.append((r, key in seen))
        seen.add(key)
    return out


def payload_of(r):
    try:
        p = json.loads(r["payload"])
    except (TypeError, ValueError):
        return None
    return p if isinstance(p, dict) else None


def fold(base, register, stored, build, required, create, update, delete, on_delete, time_field,
         extra_refusal=None):
    state = dict(stored)
    stats = {}
    for r, resent in changes_of(base, register):
        doc, action = r["doc_id"], r["action"]
        if doc is None or resent:
            continue
        p = payload_of(r)
        if action not in (create, update, delete) or p is None:
            continue
        exists = doc in state
        if action == create and exists:
            continue
        if action in (update, delete) and not exists:
            continue
        if action in (create, update):
            if any(p.get(f) is None for f in required):
                continue
            if extra_refusal and extra_refusal(p):
                continue
            state[doc] = build(p, r["received_at"], action == create)
        else:
            state[doc] = dict(state[doc], **on_delete, **{time_field: r["received_at"]})
        st = stats.setdefault(doc, [0, None])
        st[0] += 1
        st[1] = r["change_id"]
    return state, stats


def incidents(base):
    stored = {}
    for r in load(base, "incidents"):
        if None in (r["poliza_id_nk"], r["severidad"], r["descripcion_error"], r["valores"]):
            continue
        stored[r["doc_id"]] = {
            "poliza_id_nk": r["poliza_id_nk"], "severidad": r["severidad"],
            "status": r["status"] if r["status"] is not None else "DETECTADA",
            "descripcion_error": r["descripcion_error"], "fec_deteccion": parse_ts(r["fec_deteccion"]),
            "fec_actualizacion": parse_ts(r["fec_actualizacion"]),
            "activo": r["activo"] if r["activo"] is not None else True}

    def build(p, at, is_create):
        detected = parse_ts(as_text(p.get("fec_deteccion")))
        return {"poliza_id_nk": as_text(p.get("poliza_id_nk")), "severidad": as_text(p.get("severidad")),
                "status": as_text(p.get("status")) or ("DETECTADA" if p.get("status") is None else ""),
                "descripcion_error": as_text(p.get("descripcion_error")),
                "fec_deteccion": (detected or at) if is_create else detected,
                "fec_actualizacion": at,
                "activo": as_bool(p.get("activo")) if as_bool(p.get("activo")) is not None else True}
    return fold(base, "incidencias", stored, build,
                ["poliza_id_nk", "severidad", "descripcion_error", "valores"], "CREATE", "UPDATE", "CLOSE",
                {"activo": False, "status": "CERRADA-MANUAL"}, "fec_actualizacion")


def requests(base):
    def conform(get, at=None):
        def s(f):
            v = get(f)
            return "" if v is None else v
        status = get("status")
        activo = get("activo")
        return {"titulo": get("titulo"), "id_pedimento_padre": s("id_pedimento_padre"),
                "id_responsable": s("id_responsable"),
                "status": status if status is not None else "SOLICITADO",
                "fec_inicio": parse_date(get("fec_inicio")), "fec_fin": parse_date(get("fec_fin")),
                "activo": activo if activo is not None else True}
    stored = {}
    for r in load(base, "work_requests"):
        if r["titulo"] is None:
            continue
        rec = conform(r.get)
        rec["fec_status"] = r["fec_status"]
        stored[r["doc_id"]] = rec

    def build(p, at, is_create):
        def get(f):
            v = p.get(f)
            return as_bool(v) if f == "activo" else as_text(v)
        rec = conform(get)
        rec["fec_status"] = at
        return rec
    return fold(base, "pedimentos", stored, build, ["titulo"], "CREATE", "UPDATE", "DELETE",
                {"activo": False, "status": "CANCELADO"}, "fec_status")


def rules(base):
    stored = {}
    for r in load(base, "quality_rules"):
        if r["nombre_funcion"] is None or r["severidad"] is None:
            continue
        stored[r["doc_id"]] = {"nombre_funcion": r["nombre_funcion"], "severidad": r["severidad"],
                               "status": r["status"] if r["status"] is not None else "ACTIVO",
                               "activo": r["activo"] if r["activo"] is not None else True,
                               "fec_status": r["fec_status"]}

    def build(p, at, is_create):
        activo = True if is_create else (as_bool(p.get("activo")) if as_bool(p.get("activo")) is not None
                                         else True)
        return {"nombre_funcion": as_text(p.get("nombre_funcion")), "severidad": as_text(p.get("severidad")),
                "status": "ACTIVO" if activo else "INACTIVO", "activo": activo, "fec_status": at}

    def bad_tags(p):
        v = p.get("tags_config")
        return v is not None and not isinstance(v, str)
    return fold(base, "reglas", stored, build, ["nombre_funcion", "severidad"], "CREATE", "UPDATE", "DELETE",
                {"activo": False, "status": "INACTIVO"}, "fec_status", bad_tags)


def _resp(e):
    e = e if isinstance(e, dict) else {}
    def s(f, d):
        v = as_text(e.get(f))
        return d if v is None else v
    return (s("linea_negocio", "General"), s("ramo", "General"), s("subramo", ""), s("cve_producto", ""),
            as_bool(e.get("es_principal")) if as_bool(e.get("es_principal")) is not None else False)


def users(base, edits_only=False):
    state = {}
    for r in load(base, "gov_users"):
        if r["nombre_completo"] is None:
            continue
        state[r["doc_id"]] = {"nombre_completo": r["nombre_completo"],
                              "rol_jerarquico": r["rol_jerarquico"] or ("ANALISTA" if r["rol_jerarquico"] is None else ""),
                              "status": r["status"] if r["status"] is not None else "ACTIVO",
                              "activo": r["activo"] if r["activo"] is not None else True,
                              "resp": [_resp(x) for x in (r["responsabilidades"] or [])],
                              "fec_status": r["fec_status"]}
    stats, touched = {}, set()
    rows = (sorted(((r, False) for r in load(base, "register_changes") if r["register"] == "usuarios"),
                   key=lambda x: x[0]["change_id"]) if edits_only else changes_of(base, "usuarios"))
    for r, resent in rows:
        doc, a = r["doc_id"], r["action"]
        if doc is None or resent:
            continue
        if edits_only and (a not in ("ADD_RESP", "REMOVE_RESP") or doc not in state):
            continue
        touched.add(doc)
        p = payload_of(r)
        if p is None:
            continue
        exists = doc in state
        has_name = p.get("nombre_completo") is not None
        at = r["received_at"]
        if not edits_only and a == "UPSERT" and not has_name:
            continue
        if a in ("UPDATE", "DELETE", "ADD_RESP", "REMOVE_RESP") and not exists:
            continue
        if not edits_only and a == "UPDATE" and not has_name:
            continue
        if a == "REMOVE_RESP":
            idx = p.get("index")
            text = as_text(idx)
            ok = text is not None and re.fullmatch(r"-?[0-9]{1,9}", text) is not None
            if not ok or not (0 <= int(text) < len(state[doc]["resp"])):
                continue
        if a in ("UPSERT", "UPDATE"):
            if edits_only:
                continue
            rol = as_text(p.get("rol_jerarquico"))
            st = as_text(p.get("status"))
            act = as_bool(p.get("activo"))
            rs = p.get("responsabilidades")
            state[doc] = {"nombre_completo": as_text(p.get("nombre_completo")),
                          "rol_jerarquico": rol if rol is not None else "ANALISTA",
                          "status": st if st is not None else "ACTIVO",
                          "activo": act if act is not None else True,
                          "resp": [_resp(x) for x in rs] if isinstance(rs, list) else [],
                          "fec_status": at}
        elif a == "DELETE":
            state[doc] = dict(state[doc], activo=False, fec_status=at)
        elif a == "ADD_RESP":
            state[doc] = dict(state[doc], resp=state[doc]["resp"] + [_resp(p)], fec_status=at)
        elif a == "REMOVE_RESP":
            i = int(as_text(p.get("index")))
            state[doc] = dict(state[doc], resp=[x for k, x in enumerate(state[doc]["resp"]) if k != i],
                              fec_status=at)
        else:
            continue
        s = stats.setdefault(doc, [0, None])
        s[0] += 1
        s[1] = r["change_id"]
    return state, stats, touched
