"""Write workflows: functions that take a shop snapshot and a batch of requests and return a `WriteResult`.

Each function expects `seq` to be unique. The `Workflow` declared alongside it guarantees this: it selects
its requests from a feed, drops duplicate and already processed requests, and commits the result to a store.
"""
