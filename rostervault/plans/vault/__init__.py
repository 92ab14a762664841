"""Incremental, restartable loads of hubs, links and the history satellite."""
