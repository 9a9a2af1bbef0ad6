"""English names of sites as labelled examples for the URL filter.

Every unwanted subject has many names, so that its words tell even alone, and
words that go with anything (blog, best, free, online) occur on both sides. Ordinary
names include harmless uses of telling words, such as adult education or small ads.
"""

UNWANTED = tuple("""
adult-video adult-movies adult-chat-room adult-dating-world adult-toys-online the-adult-store adult-cams
adult-films-hd best-adult-sites adult-friend-club adult-magazines adult-webcams adult-personals adult-entertainment
adult-classifieds adult-content adult-pictures adult-stories adult-games adult-cinema adult-stars adult-novelties
adults-only free-adult-movies hot-adult-chat adult-channel adult-web adult-stream-live
porn-tube free-porn porn-videos-hd porn-hub best-porn-blog amateur-porn porn-star-pics vintage-porn-archive
porn-movies-online daily-porn porn-world my-porn-site
xxx-video xxx-movies free-xxx xxx-tube-online hot-xxx-pics xxx-cams-live xxx-world best-xxx-links xxx-photo-blog
the-xxx-club xxx-stream
hot-sex sex-chat sex-videos free-sex-movies sex-shop-online sex-cams-live sex-dating-club sex-stories-blog
best-sex-toys phone-sex-line sex-tube sex-pics-world
nude-cams nude-photos nude-celebs free-nude-pics nude-models-blog nude-girls best-nude-galleries nude-beach-pics
nude-video-club nude-selfies daily-nude
naked-girls naked-celebs naked-pics-daily naked-women-photos live-naked-cams naked-video naked-news
free-naked-models
escort-girls escort-service city-escort vip-escort-agency escort-guide-online london-escort best-escort-ads
escort-directory my-escort-blog independent-escort escort-world luxury-escorts escorts-tonight local-escorts
escorts-online
erotic-stories erotic-massage erotic-photos erotic-video free-erotic-movies erotic-art-cams erotic-chat
erotica-online erotica-blog
webcam-girls cam-girls-live live-cams free-cams hot-cams-tonight private-cams cam-models-online cam-chat-girls
hookup-tonight hookup-finder local-hookup easy-hookups hookup-dating casual-hookup-club best-hookup-sites
milf-videos milf-tube hot-milf milf-dating milf-pics-blog free-milf
fetish-videos fetish-club fetish-cams fetish-store-online best-fetish-pics fetish-world
hentai-videos free-hentai hentai-comics hentai-tube best-hentai hentai-world
strip-club-girls strip-poker-live striptease-cams striptease-videos strippers-tonight private-strippers
strippers-online
swingers-club swingers-dating local-swingers swingers-party
sexy-girls sexy-cams sexy-photos-blog sexy-singles sexy-video-chat hot-sexy-models sexy-lingerie-pics sexy-babes
horny-singles horny-housewives horny-chat horny-cams
hot-babes babes-gallery bikini-babes babes-video hot-girls-pics hot-singles-tonight
playboy-pics playmate-photos topless-models topless-photos topless-video
lust-videos lust-stories lust-cams kinky-chat kinky-dating kinky-videos kinky-toys bdsm-videos bdsm-club bdsm-dating
bdsm-toys
best-casino free-casino casino-bonus online-casino casino-games live-casino-club royal-casino casino-world
vegas-casino casino-slots my-casino-blog mobile-casino crypto-casino casino-jackpot grand-casino-online
casinos-online best-casinos new-casinos
poker-bonus online-poker free-poker-chips poker-room texas-poker poker-stars-club poker-money video-poker poker-blog
live-poker-world best-poker-sites
slots-bonus free-slots slots-online lucky-slots slots-jackpot slots-casino vegas-slots mega-slots best-slots
slots-world daily-slots slot-machines-free slot-games-online lucky-slot slot-bonus
jackpot-slots jackpot-city mega-jackpot jackpot-winner daily-jackpot jackpot-party jackpot-games jackpot-online
bets-online free-bets best-bets live-bets bets-today sure-bets-blog football-bets crypto-bets
sports-betting betting-tips online-betting betting-odds live-betting betting-site horse-betting best-betting-blog
betting-world football-betting betting-bonus betting-club
gambling-online gambling-sites gambling-bonus real-gambling gambling-games best-gambling gambling-world gamble-now
gamble-free gamble-online
roulette-online roulette-system free-roulette live-roulette roulette-bonus win-roulette
blackjack-online blackjack-bonus free-blackjack live-blackjack blackjack-casino win-blackjack
baccarat-online baccarat-live baccarat-casino baccarat-bonus craps-online craps-casino keno-online keno-bonus
lottery-win lottery-winner online-lottery mega-lottery lottery-numbers lottery-tickets free-lottery lottery-prize
lottery-jackpot lottery-world euro-lottery lottery-blog lotto-online lotto-winner free-lotto lotto-jackpot
lotto-numbers
bingo-bonus online-bingo free-bingo bingo-cash bingo-jackpot bingo-casino
bookmaker-bonus best-bookmakers online-bookmaker bookmakers-odds bookie-online bookie-bonus wager-online wager-bonus
wagering-site free-wager
sweepstakes-winner free-sweepstakes cash-sweepstakes sweepstakes-prize
cheap-viagra viagra-pills buy-viagra viagra-online generic-viagra viagra-shop free-viagra-samples viagra-store
natural-viagra viagra-blog order-viagra
buy-cialis cialis-online generic-cialis cheap-cialis cialis-pills cialis-store levitra-online buy-levitra
cheap-levitra
pills-shop diet-pills cheap-pills pills-online buy-pills sleeping-pills-store blue-pills best-pills
weight-loss-pills pills-world male-pills
online-pharmacy cheap-pharmacy pharmacy-no-prescription discount-pharmacy canadian-pharmacy pharmacy-deals
overseas-pharmacy best-pharmacy-store
cheap-meds meds-online buy-meds meds-no-prescription discount-meds meds-store
buy-xanax xanax-online cheap-xanax buy-valium valium-online buy-tramadol tramadol-online cheap-tramadol
buy-oxycontin oxycontin-online buy-ambien ambien-online buy-adderall adderall-online phentermine-online
buy-phentermine
buy-steroids steroids-online steroids-shop cheap-steroids best-steroids anabolic-steroids steroid-store
steroid-pills
penis-pills penis-enlargement bigger-penis enlargement-pills male-enlargement male-enhancement enhancement-pills
slimming-pills slimming-tea-deal fat-burner-pills fat-burner miracle-diet miracle-cure-pills miracle-pills
detox-pills keto-pills keto-gummies
buy-cocaine cocaine-online buy-weed weed-online cheap-weed weed-store buy-cannabis cannabis-deals buy-mdma
mdma-online
replica-bags replica-watches replica-shoes replica-store best-replica luxury-replica replica-handbags cheap-replicas
replicas-online
fake-watches fake-bags fake-id-cards fake-passports fake-diploma fake-followers fake-money-shop fake-documents
best-fake-reviews fake-designer-shoes
counterfeit-money counterfeit-notes buy-counterfeit counterfeit-watches counterfeit-store knockoff-bags
knockoff-watches knockoff-shoes
loan-fast payday-loan fast-cash-loan loan-no-credit-check instant-loan easy-loan loan-today bad-credit-loan
loan-approval-now quick-loan payday-loans cheap-loans instant-loans loans-online payday-cash payday-advance
payday-online
win-money easy-money make-money-fast money-from-home free-money quick-money earn-money-online money-maker
money-secrets double-your-money
fast-cash cash-now easy-cash free-cash cash-prize instant-cash cash-bonus cash-advance
get-rich-quick rich-fast rich-secrets millionaire-secrets millionaire-system instant-millionaire earn-from-home
earn-fast passive-earn
forex-signals forex-robot forex-profit forex-bonus forex-secrets binary-options-profit binary-options-bonus
binary-options-signals
bitcoin-doubler bitcoin-profit free-bitcoin bitcoin-giveaway bitcoin-millionaire crypto-giveaway crypto-profit
crypto-doubler crypto-pump free-crypto crypto-signals
free-giveaway iphone-giveaway giveaway-winner giveaway-prize free-gift-cards gift-card-generator free-iphone
claim-your-prize prize-winner claim-prize claim-bonus
promo-spam spam-mailer bulk-spam spam-tools spam-service spam-bot bulk-mailer bulk-email-blast email-blaster
click-ads track-clicks buy-clicks cheap-clicks paid-clicks clicks-exchange click-tracker pay-per-click
click-bank-ads click-network
ad-server ad-network ad-exchange ad-tracker ad-delivery pop-ad ad-click ads-server ads-network banner-ads popup-ads
push-ads ads-delivery ads-tracker native-ads text-ads
adserver-online adserver-media popunder-traffic popunder-network popup-traffic popup-maker banner-exchange
banner-traffic banner-click
tracking-pixel tracker-pixel pixel-tracker visitor-tracker user-tracker affiliate-tracker affiliate-offers
affiliate-network affiliate-cash affiliate-links telemetry-tracker
link-farm link-exchange buy-links cheap-links paid-links backlinks-shop buy-backlinks cheap-backlinks
backlink-generator backlink-farm
seo-links seo-backlinks cheap-seo seo-traffic black-hat-seo seo-spam seo-ranking-boost seo-tricks
buy-traffic web-traffic-bot cheap-traffic traffic-exchange traffic-generator buy-followers cheap-followers
instant-followers followers-shop buy-likes cheap-likes instant-likes
warez-download free-warez warez-world keygen-download free-keygen keygen-crack serial-crack crack-download
software-crack game-cracks cracks-free cracked-software cracked-games cracked-apps nulled-scripts nulled-themes
torrent-movies free-torrents torrents-download pirate-torrents pirate-movies pirate-streams pirate-software
malware-download free-malware phishing-kit phishing-page hacked-accounts hacked-passwords account-hack
hack-generator stolen-cards carding-forum carding-shop
essay-mill buy-essays cheap-essays buy-degree buy-diploma diploma-mill
mail-order-brides russian-brides asian-brides brides-online brides-dating
psychic-hotline free-psychic psychic-online love-spells love-spells-caster black-magic-spells
clickbait-news shocking-celeb-secrets shocking-videos
""".split())

ORDINARY = tuple("""
art-museum city-museum science-museum railway-museum toy-museum museum-of-modern-art museum-blog maritime-museum
museum-store war-museum money-museum
bike-repair bike-shop mountain-bike bike-club city-bikes bike-tours watch-repair shoe-repair phone-repair car-repair
book-club book-review book-shop old-books book-blog childrens-books book-fair audio-books cook-books world-of-books
free-books
car-review classic-cars car-parts car-club electric-cars used-cars car-rental slot-car-racing ford-escort-owners
car-insurance-guide
city-library public-library university-library digital-library library-news toy-library loan-library library-online
map-library
climate-report climate-science climate-action climate-data weather-today weather-report weather-forecast
local-weather weather-maps storm-tracker
cooking-school cooking-blog easy-cooking italian-cooking home-cooking recipe-book easy-recipes best-recipes
vegan-recipes family-recipes recipes-online daily-recipe
data-science open-data data-journal data-center data-analysis-blog big-data data-tools computer-science science-news
science-daily science-blog popular-science life-science science-journal science-for-kids
family-doctor doctor-online family-blog family-history family-travel family-law family-games health-center
public-health health-news mental-health womens-health health-blog sexual-health-clinic world-health health-insurance
childrens-hospital city-hospital hospital-pharmacy pharmacy-school school-of-pharmacy
film-review film-festival film-club film-history short-films film-school movie-reviews classic-movies movie-news
movie-database silent-movies video-lessons video-editing video-production music-video-archive video-games
video-store
football-club football-news football-results football-history womens-football football-tickets basketball-league
tennis-club cricket-scores rugby-union ice-hockey sports-news sports-club winter-sports sports-medicine sports-blog
water-sports running-club swimming-pool swim-team golf-course
free-software open-source software-engineering software-blog software-tools free-fonts free-maps free-press
free-speech free-courses free-university free-music-lessons linux-users linux-kernel programming-language
learn-programming web-design web-developer web-tools web-standards code-review code-academy game-developer
garden-center garden-plants garden-blog botanical-garden city-garden garden-tools weed-control garden-weeds
flower-shop flower-garden house-plants tree-care wild-flowers
history-archive local-history world-history history-blog military-history ancient-history history-channel
history-of-art oral-history national-archive web-archive news-archive photo-archive
home-page home-improvement home-office home-school home-garden home-design my-home-page home-security home-for-sale
house-building real-estate apartment-guide
kids-games kids-club kids-science board-games card-games chess-club chess-games chess-online puzzle-games word-games
retro-games game-review games-workshop bingo-for-schools playing-cards magic-cards
language-school english-lessons learn-spanish learn-german french-course language-exchange language-blog
sign-language grammar-guide online-dictionary translation-service world-languages
local-news news-online world-news daily-news business-news news-blog morning-news city-news news-today tech-news
breaking-news good-news school-news evening-post daily-times weekly-journal herald-tribune
math-help math-games math-lessons math-olympiad math-blog physics-forum physics-lab chemistry-lessons biology-online
biology-lab astronomy-club space-station space-news
music-school music-festival live-music music-blog folk-music music-shop classical-music jazz-club jazz-music
rock-music guitar-lessons piano-lessons choir-music opera-house symphony-orchestra music-theory world-music
live-concerts
nature-photo nature-reserve nature-blog nature-trail national-park city-park wildlife-trust bird-watching bird-club
butterfly-garden whale-watching animal-shelter animal-rescue cat-care dog-training dog-club horse-riding
horse-rescue pet-shop pet-care zoo-friends
photo-blog photo-club photo-gallery photo-school photo-contest wedding-photos travel-photos photo-studio
street-photography model-railway model-trains model-aircraft art-gallery art-school street-art art-blog art-history
digital-art art-supplies nude-in-art-history
public-radio radio-club radio-news local-radio radio-drama internet-radio radio-station television-guide
podcast-network history-podcast
shop-online online-store online-courses online-banking online-maps online-learning gift-shop coffee-shop tea-shop
toy-store furniture-store clothing-store shoe-store hardware-store music-store best-price-electronics cheap-flights
cheap-hotels cheap-travel discount-books second-hand-shop hand-bags leather-bags swiss-watches antique-watches
farm-shop organic-farm dairy-farm city-farm wind-farm
state-university open-university university-press university-hospital college-football community-college high-school
primary-school school-district school-library school-bus summer-school law-school business-school medical-school
graduate-school student-union student-housing student-loan-advice teachers-college adult-education adult-literacy
young-adult-fiction sex-education essay-writing-help degree-courses
travel-guide travel-blog world-travel train-travel travel-agency travel-insurance budget-travel travel-news
city-guide hotel-guide beach-hotel mountain-hotel bed-and-breakfast youth-hostel camping-site hiking-trails
walking-club sailing-club ski-resort island-ferry airport-parking bus-timetable traffic-news traffic-report
london-tube-map railway-timetable
world-map city-map street-map world-heritage world-bank world-cup world-wide-web world-atlas road-map weather-world
community-bank savings-bank credit-union personal-finance finance-news stock-market tax-advice tax-office
pension-fund mortgage-advice small-business business-blog business-directory job-search job-center career-advice
money-advice charity-fund lottery-heritage-fund cash-flow-planning
city-council town-hall state-government national-parliament election-results public-safety police-department
fire-department court-records human-rights civil-rights legal-aid law-firm law-journal gambling-help debt-advice
drug-safety drug-prevention cancer-research heart-foundation medical-journal medicine-today dental-clinic eye-clinic
yoga-studio fitness-center healthy-diet nutrition-guide
church-choir church-history parish-church bible-study buddhist-temple jewish-museum islamic-art interfaith-forum
knitting-club knitting-patterns sewing-patterns quilt-patterns wood-working pottery-studio craft-fair craft-beer
wine-guide wine-tasting cheese-makers bakery-blog bread-baking cake-decorating pizza-restaurant sushi-restaurant
restaurant-guide street-food food-blog food-safety food-bank
solar-power solar-energy wind-energy energy-saving water-company recycling-center electric-power nuclear-physics
green-living green-energy
internet-society network-engineering social-network computer-club computer-museum computer-repair robot-club
robot-lab security-news security-research email-help help-center support-forum user-guide user-forum
discussion-forum question-and-answers chat-help link-collection useful-links links-to-museums click-here-for-help
privacy-policy terms-of-service contact-us about-us site-map search-results latest-articles article-archive
press-release annual-report
free-ebooks free-maps-online free-recipes free-patterns free-sheet-music free-museum-days free-encyclopedia
free-clinic free-school free-church free-range-farm duty-free-shops sugar-free-baking gluten-free-kitchen
free-photos free-lessons free-dictionary free-weather free-wifi-cafes free-knowledge
online-encyclopedia online-newspaper online-calculator online-translator online-magazine online-bookshop
online-museum online-atlas online-school online-tutor online-calendar online-health-guide online-radio
news-archive-online physics-online history-online recipes-and-menus-online tickets-online tax-forms-online
parish-records-online
cheap-eats cheap-rail-tickets cheap-furniture cheap-textbooks cheap-meals cheap-travel-tips best-hikes best-books
best-restaurants best-museums best-coffee best-schools best-recipes-blog best-of-jazz buy-local buy-books buy-bikes
buy-tickets buy-a-house buy-organic how-to-buy-a-car
live-scores live-weather live-theater live-radio live-news live-traffic live-trains hot-soup hot-sauce
hot-air-balloons red-hot-chili-recipes fast-trains fast-food-history fast-bikes quick-meals quick-recipes
quick-guide easy-crafts easy-piano easy-math instant-noodles instant-coffee
useful-links-for-teachers links-for-parents golf-links family-links related-links download-center download-maps
download-forms software-download driver-download video-archive video-library video-art video-guide picture-library
picture-books pictures-of-birds pics-of-nature girls-football girls-choir boys-and-girls-club girls-who-code
women-in-science womens-history
chat-room-for-parents language-chat phone-shop phone-book phone-history room-planner tea-room service-manuals
public-service postal-service bus-service military-service agency-for-energy news-agency space-agency
employment-agency magic-show magic-tricks black-history black-forest-hotel love-poems love-of-gardening
dating-old-maps carbon-dating
money-and-banking money-history money-saving-tips rare-money cash-and-carry cash-register-repair credit-history
bonus-tracks bonus-chapters prize-for-literature nobel-prize math-prize science-prize winner-of-the-cup
win-the-match millionaire-quiz-show rich-history rich-soil secrets-of-the-sea family-secrets secret-recipes
system-administration solar-system operating-system school-system robot-builders robot-games
network-of-libraries rail-network research-network network-tools traffic-safety traffic-lights exchange-students
stock-exchange book-exchange seed-exchange house-exchange server-administration mail-server web-server
storm-tracker-maps fitness-tracker bird-tracker parcel-tracking parcel-tracker flight-tracker issue-tracker
native-plants native-languages banner-making flag-and-banner-history delivery-service pizza-delivery text-editor
text-archive media-library social-media-museum
diet-and-health diet-advice sleeping-beauty-ballet weight-lifting weight-training weight-loss-clinic miracle-plays
natural-history natural-science natural-parks designer-furniture luxury-trains luxury-hotels luxury-cruises
discount-travel-cards discount-tickets essay-collection essays-on-history diploma-courses passport-office
passport-photos gift-cards-handmade gift-ideas card-making id-card-office russian-lessons asian-cooking
brides-and-grooms-photos spells-and-grammar private-gardens private-museum male-voice-choir local-food local-artists
local-government vip-lounge-airport
tube-amplifiers test-tube-science tube-strike-news stream-fishing mountain-stream pirate-museum pirate-ships
pirate-party-games stars-and-planets film-stars star-maps party-planning party-games models-of-ships scale-models
model-ships toys-for-babies wooden-toys toys-museum cracks-in-ice generator-repair wind-generator account-help
account-settings password-help stolen-art-register farm-museum mill-museum water-mill wind-mill horse-racing-history
texas-poets vegas-weather numbers-and-shapes prime-numbers tickets-and-tours escort-vessels naval-escort-history
replica-ships replica-castles
the-daily-poem poetry-club short-stories ghost-stories story-telling love-stories love-letters romance-novels
writers-guild writing-tips literary-review comic-books comics-blog theater-company city-theater dance-school
dance-company ballet-company wedding-planner wedding-dresses fashion-blog fashion-week baby-names baby-clothes
parenting-blog parents-forum
video-conference private-school secret-garden royal-society royal-palace royal-gardens grand-hotel grand-canyon
mega-bookstore lucky-dog-shelter hot-springs hot-chocolate girls-school girl-scouts womens-institute singles-tennis
russian-literature asian-studies texas-history vegas-travel-guide canadian-history
videos-for-teachers science-videos cooking-videos nature-videos music-videos travel-videos history-videos
how-to-videos animal-videos family-movies movies-for-kids movies-in-the-park old-movies
learn-now news-now act-now weather-now know-your-rights your-health your-garden find-your-library your-city
improve-your-writing letters-from-home views-from-space recipes-from-italy stories-from-africa from-farm-to-table
notes-from-class
order-of-nuns law-and-order order-books historic-sites heritage-sites camp-sites building-sites travel-deals
hotel-deals book-deals treatment-options study-options options-for-schools running-shoes dance-shoes
shoes-for-hikers walking-shoes
traffic-signals railway-signals signals-and-systems paid-leave paid-holidays pixel-art pixel-fonts low-fat-cooking
fat-and-sugar-facts map-maker furniture-maker watch-maker film-maker claim-forms insurance-claim advance-notice
advance-tickets concerts-tonight television-tonight tonight-sky
contest-winner award-winner cash-machines petty-cash-forms family-pics holiday-pics student-loans library-loans
loan-of-art non-profit profit-and-loss-accounts generic-medicine generic-programming comic-strip comic-strip-archive
prescription-glasses prescription-service earn-a-degree learn-and-earn
fake-news-research fake-fur-patterns binary-numbers binary-stars sleep-and-dreams fan-sites bulk-food
click-to-call-help crypto-research crypto-history psychic-research dating-of-fossils mail-order-plants popup-books
popup-museum odds-and-ends deals-on-wheels wager-history new-books new-music new-york-guide get-well-cards
get-involved check-lists make-music make-and-mend
small-ads classified-ads job-ads car-ads pet-ads local-ads house-ads newspaper-ads farm-ads boat-ads ads-for-musicians
bike-ads history-of-ads vintage-ads-museum free-ads property-ads
""".split())
