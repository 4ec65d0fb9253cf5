"""A small labelled URL table to start a URL filter with.

The hosts are made up; their words are typical of the sites that a training
corpus leaves out (pill shops, casinos, adult sites, link farms, ad servers)
and of those that it wants.  Replace or extend it with own judgements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BLOCKED_URLS = """
http://cheap-meds.example.com/buy
https://www.discount-pills.example.org/order/1
http://pills4you.example.net/en/12
https://cheap-viagra.example.com/shop/3
http://www.cheap-tickets-pills.example.net/22.html
https://casino-royal.example.com/play
http://m.online-casino.example.net/slots/7
https://www.win-big-casino.example.org/bonus
http://poker-win.example.com/en/9
https://bet-and-win.example.net/odds/4
http://jackpot-casino.example.org/
https://adult-videos.example.com/1
http://www.adult-chat.example.net/live
https://xxx-adult.example.org/en/3
http://hot-sex-cams.example.com/5
https://porn-x.example.net/new
http://spam-links.example.com/1
https://link-farm.example.net/seo/8
http://www.seo-spam.example.org/cheap/links
https://backlink-farm.example.com/en/2
http://ads-server.example.com/click
https://www.ads-banner.example.net/en/11
http://track-ads.example.org/pixel
https://ad-track.example.com/redirect/6
http://click-track.example.net/c/1
https://malware-download.example.com/free
http://free-crack-keys.example.net/win
https://phish-login.example.org/bank
http://buy-pills-online.example.com/en/7
https://spam-farm-network.example.org/en/14
http://content-farm.example.com/en/top-10
http://cheap-watches-spam.example.com/sale
https://adserver-tracking.example.com/en/1
http://tracking-pixel.example.net/t/5
https://adult-dating.example.com/en/2
http://live-casino-bets.example.com/en/8
https://free-bets-today.example.org/win
http://cheap-loans-fast.example.com/apply
""".split()

ALLOWED_URLS = """
https://www.city-library.example.com/en/12
http://news-of-the-day.example.org/2023/04/story
https://blog.garden-notes.example.net/en/5
http://www.university-physics.example.org/lectures/3
https://m.weather-report.example.com/de/44
http://history-museum.example.net/fr/8
https://open-encyclopedia.example.org/es/77
http://www.health-advice.example.com/en/6
https://cooking-with-friends.example.net/recipes/19
http://blog.train-travel.example.com/fr/21
https://docs.software-guide.example.org/en/install.html
http://music-teachers.example.net/en/31
https://www.parliament-records.example.org/de/102
http://m.football-results.example.com/es/64
https://local-paper.example.net/en/archive/7
http://river-birds.example.org/en/15
https://www.chess-club.example.com/en/9
http://blog.stone-houses.example.net/de/3
https://forum.home-repair.example.com/thread/88
http://mathematics-notes.example.org/en/2
https://www.theatre-review.example.net/en/40
http://the-hiking-post.example.com/en/18
https://m.science-weekly.example.org/fr/55
http://translation-office.example.net/es/4
https://www.northern-star.example.com/en/27
http://tennis-association.example.org/en/33
https://blog.other-thoughts.example.net/en/71
http://nation-and-region.example.com/de/12
https://www.winter-gardens.example.org/en/6
http://address-book.example.net/en/10
https://tradesman-guild.example.com/de/8
http://www.railway-tracks.example.org/en/17
https://adults-evening-school.example.net/en/courses
http://farm-shop.example.com/en/vegetables
http://athens.example.com/en/4
http://thousandislands.example.com/fr/16
https://nathanael.example.com/en/52.html
http://leathergoods.example.com/de/7
https://northend.example.com/en/93
http://m.authors.example.com/en/38
https://old-houses.example.com/en/61
http://maps-and-atlases.example.com/en/24
http://the-daily-letter.example.com/1
https://small-boats.example.com/en/47
http://school-of-design.example.com/fr/35
https://lamps-and-tables.example.com/9
http://www.observatory.example.com/en/13
https://tides-and-moon.example.com/es/20
http://reading-room.example.com/2
https://blog.woodworking.example.com/en/80
http://history-of-tea.example.com/6
https://notebook.example.com/en/54
http://southern-trees.example.com/3
https://hand-and-thread.example.com/en/16
http://m.interior.example.com/de/29
https://court-reports.example.com/en/73
""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, blocked): 1 for URLs to block."""
    rows = [(url, 1) for url in BLOCKED_URLS] + [(url, 0) for url in ALLOWED_URLS]
    return spark.createDataFrame(rows, "url string, blocked int")
