"""Business constants and defaults.

Every value here is a default that callers can override through function
parameters; the values themselves fix the meaning of the profile, the label
and the segments, so they must not drift.
"""

from __future__ import annotations

import datetime as _dt

# Cutoff date that tenure and recency are measured against.
CUTOFF = _dt.datetime(2018, 10, 1, 0, 0, 0)

# Macro-region of each Brazilian state code (exact, case-sensitive match).
REGIONS: dict[str, list[str]] = {
    "Norte": ["AM", "RR", "AP", "PA", "TO", "RO", "AC"],
    "Nordeste": ["MA", "PI", "CE", "RN", "PE", "PB", "SE", "AL", "BA"],
    "Centro-Oeste": ["MT", "MS", "GO", "DF"],
    "Sudeste": ["SP", "RJ", "MG", "ES"],
    "Sul": ["PR", "SC", "RS"],
}
UNKNOWN_REGION = "Desconocido"
UNKNOWN_CATEGORY = "unknown"
CREDIT_CARD = "credit_card"

# Label rule: credit use, an outlier maximum ticket and repeat buying.
LABEL_TICKET_FACTOR = 1.5
LABEL_MIN_ORDERS = 2

# Review scores are clamped to this range; unreadable ones take the default.
REVIEW_SCORE_MIN = 1.0
REVIEW_SCORE_MAX = 5.0
REVIEW_SCORE_DEFAULT = 3.0
NEGATIVE_REVIEW_MAX = 2.0

# Segment thresholds on the unrounded probability.
CREDIT_THRESHOLD = 0.3
POTENTIAL_THRESHOLD = 0.15
REVIEW_COMPLAINTS_OVER = 3
PREMIUM_MIN_INSTALLMENTS = 10
POTENTIAL_MIN_ORDERS = 3

# Segment names and the exact reason text shown with each.
SEGMENT_REASONS: dict[str, str] = {
    "REVISAR": "Alta propensión pero historial de insatisfacción",
    "PREMIUM": "Alta propensión y experiencia con crédito a largo plazo",
    "CANDIDATO": "Perfil con alta propensión a crédito",
    "POTENCIAL": "Baja propensión actual pero cliente recurrente — seguimiento recomendado",
    "NO_CANDIDATO": "Sin señales suficientes de propensión a crédito",
}
CANDIDATE_SEGMENTS = ["CANDIDATO", "PREMIUM"]

# Training defaults.
EPOCHS = 20
BATCH_SIZE = 512
LEARNING_RATE = 0.001
WEIGHT_DECAY = 1e-4
EMBEDDING_DIM = 4
HIDDEN_UNITS = (128, 64, 32)
DROPOUT = (0.4, 0.3, 0.2)
HOLDOUT_FRACTION = 0.2
SEED = 42
PLATEAU_PATIENCE = 3
PLATEAU_FACTOR = 0.5
PLATEAU_THRESHOLD = 1e-4
BN_EPS = 1e-5
BN_MOMENTUM = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
