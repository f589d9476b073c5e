SELECT row_key, pid, mdid FROM bid_timeline WHERE row_key >= '1764518400000#' AND row_key < '1767196800000#'
