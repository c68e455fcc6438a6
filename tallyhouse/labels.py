"""Categorical values in the shop data. Comparisons are always case- and whitespace-sensitive."""

# Order statuses.
COMPLETED = "Completed"
SHIPPED = "Shipped"
PROCESSING = "Processing"
CANCELLED = "Cancelled"
REFUNDED = "Refunded"
STATUSES = (COMPLETED, SHIPPED, PROCESSING, CANCELLED, REFUNDED)

# Payment methods and customer tiers.
PAYMENT_METHODS = ("Credit Card", "Debit Card", "UPI", "Net Banking", "COD")
TIERS = ("Premium", "Gold", "Silver", "Bronze")

# Product categories and subcategories.
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Home & Kitchen",
    "Books",
    "Sports",
    "Beauty",
    "Toys",
    "Automotive",
    "Health",
    "Garden",
)
SUB_CATEGORIES = ("Premium", "Standard", "Budget", "Luxury", "Eco-friendly")

# RFM segments as (minimum three-digit code, label). Lower codes map to LOST_SEGMENT.
RFM_SEGMENTS = (
    (400, "🏆 Champions"),
    (300, "⭐ Loyal"),
    (200, "🔄 Potential Loyalists"),
    (100, "⚠️ At Risk"),
)
LOST_SEGMENT = "📉 Lost"
