"""Rule vocabularies of the chatbot analytics, kept as data.

The values below define the business rules; they are matched against
lower-cased, normalised message text.  Regex entries use Java regex syntax.
"""

# Claim keywords reported per conversation, in report order.
KEYWORDS = ["cas-", "reclamo", "atrasado", "perdido", "robado"]

# Urgency phrases (regexes).
URGENCY_PATTERNS = [
    r"urgent",
    r"inmediat",
    r"rapido|rápido",
    r"hoy mismo",
    r"sin respuesta",
    r"demor",
    r"atrasad",
    r"incumplimiento",
]

# Confusion phrases (regexes).
CONFUSION_PATTERNS = [
    r"no entiendo",
    r"confus",
    r"que debo",
    r"como puedo",
    r"no me queda claro",
]

# Satisfaction phrases (regexes); WORD marks a whole-word match.
SATISFACTION_PATTERNS = [
    r"{WORD}gracias{END}",
    r"perfecto",
    r"excelente",
    r"genial",
]

# Frustration phrases (regexes).
FRUSTRATION_PATTERNS = [
    r"no entiendo",
    r"no comprendo",
    r"no me ayud",
    r"no sirve",
    r"no funciona",
    r"mal servicio",
    r"pesimo",
    r"p[eé]simo",
    r"frustrad",
    r"enojad",
    r"molest",
    r"harto",
    r"inutil",
    r"bot est[uú]pido",
    r"no responde",
    r"otra vez",
    r"ya te (dije|di)",
    r"insisto",
    r"hablar con (una )?persona",
    r"ejecutivo",
    r"humano",
]

# A user message asking about shipment tracking (regexes).
TRACKING_PATTERNS = [
    r"estado de mi env[ií]o",
    r"revisar el estado",
    r"n[uú]mero de.*ot",
    r"orden de transporte",
]

# Assistant phrases asking for the tracking number (plain substrings).
BOT_ASKS_TRACKING = [
    "orden de transporte",
    "numero de ot",
    "número de ot",
    "al menos 10",
    "10 digitos",
    "10 dígitos",
]

# The narrower set used by the repeated-request breakdown (plain substrings).
BOT_ASKS_TRACKING_LOOP = ["orden de transporte", "número de ot", "numero de ot"]

# Assistant failure messages (regexes).
BOT_ERROR_PATTERNS = [
    r"no logr[eé] entender",
    r"error (al|en) (procesar|consultar)",
    r"fall[oó] (la|el) (consulta|servicio)",
]

# Short-conversation intent cues (regexes, first match wins in the rules).
SHORT_ABANDON_PATTERNS = [r"necesito ayuda", r"men[uú] principal", r"{WORD}hola{END}"]
SHORT_INFO_PATTERNS = [r"informaci[oó]n sobre", r"productos", r"servicios"]

# Seller deflection: assistant phrases, the user's yes, and the user's complaint cues.
SELLER_PHRASES = ["tienda donde", "vendedor"]
SELLER_YES_PATTERN = r"{WORD}si{END}"
SELLER_COMPLAINT_PHRASES = ["reclamo", "retras"]

# Sentiment labels, in tie-break order for the scored rules.
SCORED_LABELS = ["Frustración", "Confusión", "Urgencia", "Satisfacción", "Resolución"]
LABEL_ERROR = "Error"
LABEL_ABANDON = "Abandono"

# Breakdown tags, in report order.
BREAKDOWN_TAGS = [
    "loop_mensaje_usuario_repetido",
    "iteracion_consulta_tracking",
    "loop_bot_solicita_ot",
    "senal_frustracion_cliente",
    "quiebre_derivacion_buyer_sin_resolucion",
    "conversacion_larga_sin_ot",
    "loop_pocos_mensajes_distintos",
    "loop_respuesta_bot_similar",
]

# Claim funnel states, from most to least advanced.
CLAIM_CREATED = "RECLAMO_CREADO"
CLAIM_INCONCLUSIVE = "RECLAMO_INCONCLUSO"
CLAIM_IN_PROGRESS = "RECLAMO_EN_PROCESO"
CLAIM_NONE = "SIN_RECLAMO"

# Claim signals, tested on the lower-cased raw message text of any role.
# The data-request pattern also accepts the accented phone word only when it
# is followed by a line break and a 40-space indent, as the upstream rule does.
CLAIM_DATA_REQUEST = (
    r"reclam|ru|correo electrónic|correo electronic|telefon|teléfono*\n {40}"
)
CLAIM_CREATION_REQUEST = r"responde[^\n]*sí|ya existe un reclam"
CLAIM_CREATION_ERROR = (
    r"hubo un problema al crear tu reclamo en este moment"
    r"|no fue posible crear el reclamo porqu"
)
CASE_ID_PATTERN = r"CAS-[A-Z0-9-]+"

# Session types.
SESSION_ABANDONED = "Abandono"
SESSION_CONVERSATION = "Conversacion"

# Marker for an undated dashboard record.
UNDATED = "—"
