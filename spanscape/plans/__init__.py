"""Ready-made jobs over a folder of tables, batch (``jobs``) and streaming (``services``)."""
