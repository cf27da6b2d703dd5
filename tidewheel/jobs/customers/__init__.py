"""Customer jobs: changelog-based profiles, cross-channel activity and segmentation."""
