"""DataFrame operators of the event study, composable with ``DataFrame.transform``."""
