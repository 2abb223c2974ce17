"""DataFrame operators of the detector and of the analyses around it."""
