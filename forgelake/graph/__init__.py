"""Graph algorithms for the actor-repository graph, fork lineage and commit author identity resolution."""
