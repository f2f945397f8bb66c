"""Registry that maps each mining job name to a function taking a `Shop`."""

from ordermill.mining.accounts import identity_groups, similar_customers
from ordermill.mining.baskets import Baskets, bought_together
from ordermill.mining.bundles import frequent_bundles
from ordermill.mining.centrality import product_centrality
from ordermill.mining.communities import product_communities
from ordermill.mining.graph import ProductGraph
from ordermill.mining.outliers import unusual_orders

MINING_JOBS = {
    "identity_groups": identity_groups,
    "similar_customers": similar_customers,
    "unusual_orders": unusual_orders,
    "bought_together": lambda shop: bought_together(Baskets.of(shop.lines)),
    "frequent_bundles": lambda shop: frequent_bundles(shop.lines),
    "product_centrality": lambda shop: product_centrality(
        ProductGraph.of(Baskets.of(shop.lines))
    ),
    "product_communities": lambda shop: product_communities(
        ProductGraph.of(Baskets.of(shop.lines))
    ),
}
