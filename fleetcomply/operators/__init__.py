"""DataFrame operators of the compliance job: conforming, scoping, matching, child
summaries, signals and payload, quality gates, reports and identity clusters."""
