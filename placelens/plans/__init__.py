"""Multi-step jobs: build, save and report; restartable and incremental builds."""
