"""Model registry: maps each model name to a callable that takes a shop, a cutoff time and an output store."""

from ordermill.models.customers import predict_repeat_purchase, segment_customers
from ordermill.models.forecasts import forecast_daily_revenue, forecast_product_demand
from ordermill.models.occasions import classify_event_type
from ordermill.models.orders import predict_cancellation, predict_days_to_settle
from ordermill.models.recommendations import recommend_products

MODELS = {
    "forecast_daily_revenue": lambda shop, cutoff, output: forecast_daily_revenue(
        shop, cutoff.date(), output
    ),
    "forecast_product_demand": lambda shop, cutoff, output: forecast_product_demand(
        shop, cutoff.date(), output
    ),
    "predict_cancellation": predict_cancellation,
    "predict_days_to_settle": predict_days_to_settle,
    "predict_repeat_purchase": predict_repeat_purchase,
    "segment_customers": segment_customers,
    "classify_event_type": classify_event_type,
    "recommend_products": recommend_products,
}
