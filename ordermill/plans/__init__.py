"""Multi-step jobs that read a store, write their outputs, and can be rerun after an interruption."""
