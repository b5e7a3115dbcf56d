"""Schema, lookup tables and sentinel values for the company registry."""

from snaphist.spec import Field, Kind, SnapshotSpec

PROVINCES = "look_provincia"
LEGAL_FORMS = "look_tipo_societario"
ADDRESS_STATUSES = "look_estado_domicilio"

# Every company has a tax ("fiscal") and a legal address.
ADDRESS_ROLES = ("fiscal", "legal")

# A company's tax ID starts with 30, 33 or 34 and has eleven digits.
TAX_ID_PATTERN = "3[034][0-9]{9}"

# Placeholder for companies that have not been assigned a tax ID yet.
PLACEHOLDER_ID = 30_000_000_000

# File name prefix of the publisher's archives, followed by the year.
ARCHIVE_STEM = "padron-entidades-"

# Address components in source file order.
_ADDRESS_PARTS = (
    "provincia",
    "localidad",
    "calle",
    "numero",
    "piso",
    "departamento",
    "cp",
    "estado_domicilio",
)


def _address_fields(role: str) -> tuple[Field, ...]:
    return (
        Field(
            f"dom_{role}_provincia", f"cd_provincia_dom_{role}", Kind.LABEL, PROVINCES
        ),
        Field(f"dom_{role}_localidad", f"nb_localidad_dom_{role}", Kind.TEXT),
        Field(f"dom_{role}_cp", f"cd_postal_dom_{role}", Kind.NUMBER),
        Field(f"dom_{role}_calle", f"nb_calle_dom_{role}", Kind.TEXT),
        Field(f"dom_{role}_numero", f"nu_calle_dom_{role}", Kind.NUMBER),
        Field(f"dom_{role}_piso", f"tx_piso_dom_{role}", Kind.SHORT_TEXT),
        Field(f"dom_{role}_departamento", f"tx_depto_dom_{role}", Kind.SHORT_TEXT),
        Field(
            f"dom_{role}_estado_domicilio",
            f"cd_estado_dom_{role}",
            Kind.LABEL,
            ADDRESS_STATUSES,
        ),
    )


REGISTRY = SnapshotSpec(
    raw_columns=(
        "cuit",
        "razon_social",
        "fecha_contrato_social",
        "tipo_societario",
        "fecha_actualizacion",
        "numero_inscripcion",
        *(f"dom_{role}_{part}" for role in ADDRESS_ROLES for part in _ADDRESS_PARTS),
    ),
    fields=(
        Field("cuit", "nu_cuit", Kind.NUMBER, required=True),
        Field("razon_social", "nb_razon_social", Kind.TEXT, required=True),
        Field("tipo_societario", "cd_tipo_societario", Kind.LABEL, LEGAL_FORMS),
        Field("fecha_contrato_social", "fh_contrato_social", Kind.DATE, required=True),
        Field("fecha_actualizacion", "fh_actualizacion", Kind.DATE),
        *(field for role in ADDRESS_ROLES for field in _address_fields(role)),
    ),
    key_pattern=TAX_ID_PATTERN,
    key_flag="cuit_valido",
    data_prefixes=("30",),
    last_update="fh_actualizacion",
    valid_from="fh_inicio_registro",
    valid_to="fh_fin_registro",
    load_id="cd_log_proceso",
    load_period="cd_periodo_proceso",
)
