"""Default business rules: thresholds, lexicons and fixed texts.

The values are one property's own and stay in Portuguese where they are
data.  Operators take them as parameter defaults,
so a property group can pass its own.
"""

from __future__ import annotations

# Reservation statuses that hold a room (compared lower-cased and trimmed).
BLOCKING_STATUSES = ("confirmada", "confirmed")

# Statuses of stays that took place or will.
STAY_STATUSES = (*BLOCKING_STATUSES, "checked_in")

# Extra charge per guest above two, per night.
EXTRA_GUEST_FEE = 15
FREE_GUESTS = 2

# Website price list per room type (nightly rate).
WEBSITE_PRICES = {"dormitorio": 25, "privado_duplo": 60, "familiar": 90}

# Guest spend tiers, right-closed: (name, lower bound exclusive, upper bound inclusive).
SPEND_TIERS = (
    ("Bronze", 0, 100),
    ("Prata", 100, 300),
    ("Ouro", 300, 1000),
    ("Platino", 1000, None),
)

# Calendar: high-season months and fixed holidays as month-day.
HIGH_SEASON_MONTHS = (12, 1, 2, 7, 8)
HOLIDAYS = ("01-01", "02-05", "03-21", "05-01", "09-16", "11-20", "12-25")

# Portuguese month names, January first.
MONTH_NAMES = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro")

# Offers by mean spend: (minimum spend exclusive, offer); the last applies otherwise.
SPEND_OFFERS = (
    (200, "Upgrade gratuito para quarto premium"),
    (100, "Desconto de 20% em serviços extras"),
)
DEFAULT_OFFER = "Café da manhã gratuito por 2 dias"
LOYALTY_STEP = 5
LOYALTY_CAP = 25
MAX_SERVICES = 3

# Activity suggestions, in list order.
PREMIUM_ACTIVITIES = ("Tour lancha premium", "Jantar romântico na laguna")
PREMIUM_SPEND = 150
GROUP_ACTIVITIES = ("Tour familiar cenotes", "Atividades grupo")
GROUP_SIZE = 2
BASIC_ACTIVITIES = ("Kayak", "Stand-up paddle", "Tour cenotes")
MAX_ACTIVITIES = 5

# Recommendation for a guest without history.
COLD_START = {
    "room_type": "dormitorio",
    "services": ("cafe_manha", "kayak"),
    "best_month": "Novembro-Março (clima perfeito)",
    "offer": "Desconto de 15% na primeira reserva",
    "activities": ("Tour cenotes", "Kayak na laguna", "Bike tour"),
    "loyalty_discount": 15,
}

# Management alerts: (type, priority, metric, threshold, action).  An alert
# fires when the metric is below the threshold.
ALERT_RULES = (
    ("receita_baixa", "alta", "revenue", 1000,
     "Revisar estratégia de preços e promoções"),
    ("baixa_ocupacao", "media", "reservations", 10,
     "Intensificar marketing digital e promoções"),
    ("reservas_ultima_hora", "baixa", "mean_lead_days", 3,
     "Incentivar reservas antecipadas com desconto"),
)

# Complaint topics and their keywords, in ranking-tie order.
COMPLAINT_TOPICS = (
    ("limpeza", ("sujo", "limpo", "limpeza", "higiene")),
    ("atendimento", ("atendimento", "staff", "funcionário", "serviço")),
    ("instalações", ("quarto", "banheiro", "instalação", "estrutura")),
    ("wifi", ("wifi", "internet", "conexão")),
    ("ruído", ("barulho", "ruído", "silêncio", "som")),
    ("localização", ("localização", "local", "acesso", "transporte")),
)
STRONG_NEGATIVE_SCORE = 0.7

# Review action bands: (minimum satisfaction %, advice); the last applies otherwise.
SATISFACTION_BANDS = (
    (90, "Excelente! Manter padrão de qualidade atual."),
    (80, "Bom nível. Focar em pequenos ajustes identificados."),
    (70, "Atenção necessária. Revisar pontos de melhoria urgentemente."),
)
LOW_SATISFACTION_ACTION = "Ação imediata necessária. Implementar plano de melhoria."

# Chat intents: first rule whose keyword occurs in the lower-cased text wins.
INTENT_RULES = (
    ("booking", ("reserva", "booking")),
    ("price", ("precio", "cost")),
    ("activities", ("atividade", "tour")),
)
DEFAULT_INTENT = "greeting"

# Front-end actions triggered by assistant replies; every rule may fire.
ACTION_RULES = (
    ("redirect_booking", ("fazer reserva", "confirmar reserva", "booking confirmed")),
    ("show_availability", ("verificar disponibilidade", "check availability")),
    ("show_activities", ("atividades", "tours", "activities")),
)

# Channel defaults.
DEFAULT_CURRENCY = "USD"
DEFAULT_PAYMENT_METHOD = "ota_collect"
DEFAULT_BED_TYPE = "mixed"
MIN_STAY = 1
MAX_STAY = 30
BOOKING_STATUSES = ("confirmed", "cancelled", "no_show", "checked_in", "checked_out")
HOSTELWORLD_STATUSES = ("confirmed", "cancelled", "no_show", "checked_in", "checked_out",
                        "pending")

# Request limit per client and window.
RATE_LIMIT = 100
RATE_WINDOW = "15 minutes"

# Cancellations are free until 24 hours before the 15:00 check-in.
CHECKIN_HOUR = 15
FREE_CANCELLATION_HOURS = 24

# Demand forecast.
FORECAST_HORIZON = 30
TREND_WEIGHT = 0.1
LOWER_RATIO = 0.7
UPPER_RATIO = 1.3
FORECAST_CONFIDENCE = 0.8
RECENT_ROWS = 30
CHAT_CONTEXT = 10
REPORT_LOOKBACK_DAYS = 30

# List price of each extra service; those sold per day count as one unit.
EXTRA_PRICES = {"cafe_manha": 8, "kayak": 15, "bicicleta": 10, "bike": 10, "lavanderia": 5,
                "tour_cenotes": 45, "tour_lancha": 35}

# What the sales channels call the room types.
CHANNEL_ROOM_TYPES = {"dormitory bed": "dormitorio", "private room": "privado_duplo",
                      "family room": "familiar"}
