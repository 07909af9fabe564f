"""DataFrame operators, one module per family: text, graph, spatial, routes, grid."""
