"""Registry of streaming jobs, keyed by name."""

from ordermill.schema import (
    CUSTOMER_REQUESTS,
    LINES,
    ORDER_REQUESTS,
    ORDERS,
    PAYMENT_REQUESTS,
    PAYMENTS,
    STATUS_REQUESTS,
)
from ordermill.streaming import boards, reminders, visits, writes

# Each factory builds its job from the shop tables and a function that reads a table or feed as a stream.
STREAMS = {
    writes.CUSTOMER_STREAM: lambda _, read_stream: writes.customer_stream(
        read_stream(CUSTOMER_REQUESTS)
    ),
    writes.ORDER_STREAM: lambda _, read_stream: writes.order_stream(
        read_stream(ORDER_REQUESTS)
    ),
    writes.PAYMENT_STREAM: lambda _, read_stream: writes.payment_stream(
        read_stream(PAYMENT_REQUESTS)
    ),
    boards.LIVE_REVENUE: lambda _, read_stream: boards.live_revenue(
        read_stream(PAYMENTS)
    ),
    boards.LIVE_DEMAND: lambda shop, read_stream: boards.live_demand(
        shop, read_stream(ORDER_REQUESTS)
    ),
    boards.LIVE_BACKLOG: lambda shop, read_stream: boards.live_backlog(
        shop, read_stream(LINES), read_stream(PAYMENTS)
    ),
    boards.STATUS_BOARD: lambda shop, read_stream: boards.status_board(
        shop, read_stream(STATUS_REQUESTS)
    ),
    visits.SESSIONS: lambda _, read_stream: visits.live_sessions(
        read_stream(ORDER_REQUESTS)
    ),
    reminders.REMINDERS: lambda _, read_stream: reminders.live_reminders(
        read_stream(ORDERS), read_stream(PAYMENTS)
    ),
}
