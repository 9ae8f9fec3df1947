"""Independent NumPy Vincenty inverse formula on WGS-84, as a test oracle."""

import numpy as np

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty(lat1, lon1, lat2, lon2, iterations=200):
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype=float) for v in (lat1, lon1, lat2, lon2))
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - F_) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - F_) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    for _ in range(iterations):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sg = np.arctan2(ss, cs)
        safe_ss = np.where(ss == 0, 1.0, ss)
        sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / safe_ss)
        c2a = 1 - sa * sa
        safe_c2a = np.where(c2a == 0, 1.0, c2a)
        c2m = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / safe_c2a)
        c = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        lam = big_l + (1 - c) * F_ * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
    u_sq = c2a * (A * A - B * B) / (B * B)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
                                         - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return np.where(ss == 0, 0.0, B * big_a * (sg - ds))
