"""DataFrame -> DataFrame operators: catalog, EAV, premises, volumes, quality and sales reconciliation."""
