"""Turkish dashboard labels for statuses, stock levels and customer segments."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.functions.sql_text import quoted

# Display labels for document statuses (in lifecycle order) and movement types.
SALES_STATUS = {
    "DRAFT": "Taslak",
    "APPROVED": "Onaylandı",
    "PARTIALLY_SHIPPED": "Kısmi Sevk",
    "SHIPPED": "Sevk Edildi",
    "CANCELLED": "İptal",
}
PURCHASE_STATUS = {
    "DRAFT": "Taslak",
    "APPROVED": "Onaylandı",
    "PARTIALLY_RECEIVED": "Kısmi Alındı",
    "RECEIVED": "Alındı",
    "CANCELLED": "İptal",
}
PRODUCTION_STATUS = {
    "DRAFT": "Taslak",
    "RELEASED": "Yayınlandı",
    "IN_PROGRESS": "Üretimde",
    "COMPLETED": "Tamamlandı",
    "CANCELLED": "İptal",
}
SHIPMENT_STATUS = {"DRAFT": "Taslak", "POSTED": "Gönderildi", "CANCELLED": "İptal"}
MOVEMENT_TYPE = {
    "PURCHASE_RECEIPT": "Satın Alma Girişi",
    "SALES_SHIPMENT": "Satış Çıkışı",
    "PRODUCTION_OUTPUT": "Üretim Çıktısı",
    "PRODUCTION_CONSUMPTION": "Üretim Tüketimi",
    "TRANSFER_IN": "Transfer Girişi",
    "TRANSFER_OUT": "Transfer Çıkışı",
    "ADJUSTMENT_IN": "Düzeltme Artış",
    "ADJUSTMENT_OUT": "Düzeltme Azalış",
}

# The register views override some labels to match the terms used by operations staff.
SALES_REGISTER_STATUS = SALES_STATUS | {"RESERVED": "Rezerveli"}
PURCHASE_REGISTER_STATUS = PURCHASE_STATUS | {
    "PARTIALLY_RECEIVED": "Kısmi Teslim",
    "RECEIVED": "Teslim Alındı",
}
PRODUCTION_REGISTER_STATUS = PRODUCTION_STATUS | {
    "RELEASED": "Serbest Bırakıldı",
    "IN_PROGRESS": "Devam Ediyor",
}

# Stock bands, from worst to best.
OUT_OF_STOCK = "Stok Yok"
CRITICAL = "Kritik"
LOW = "Düşük"
NORMAL = "Normal"


def label_sql(column: str, labels: Mapping[str, str]) -> str:
    """Build SQL that maps codes to labels; unmapped codes pass through unchanged."""
    when_clauses = " ".join(
        f"WHEN {quoted(code)} THEN {quoted(text)}" for code, text in labels.items()
    )
    return f"CASE {column} {when_clauses} ELSE {column} END"


def label(column: str, labels: Mapping[str, str]) -> Column:
    return F.expr(label_sql(column, labels))


def stock_band_sql(low_label: str = LOW) -> str:
    """Build SQL that classifies ``on_hand_qty`` against ``min_stock_level``.

    Comparisons with null never match and fall through to the next case.
    """
    return f"""
        CASE WHEN on_hand_qty <= 0 THEN '{OUT_OF_STOCK}'
             WHEN on_hand_qty <= min_stock_level THEN '{CRITICAL}'
             WHEN on_hand_qty * 2 <= min_stock_level * 3 THEN '{low_label}'
             ELSE '{NORMAL}' END"""


def stock_band(low_label: str = LOW) -> Column:
    return F.expr(stock_band_sql(low_label))


def segment_sql(at_risk_label: str = "Kayıp Risk") -> str:
    """Build SQL that segments customers by ``recency_days`` and ``order_count``."""
    return f"""
        CASE WHEN recency_days <= 90 AND order_count >= 5 THEN 'VIP'
             WHEN recency_days <= 180 THEN 'Aktif'
             WHEN recency_days <= 365 THEN 'Pasif'
             ELSE '{at_risk_label}' END"""
